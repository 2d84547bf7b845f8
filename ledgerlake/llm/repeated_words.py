"""Removal of passages that occur more than once in a corpus, word by word.

A window is a fixed number of consecutive words of one document.  Every word
that lies in a window whose word sequence also starts somewhere else, in the
same document or another, is removed; windows are judged on the input.

A count-min sketch built in a first pass rules out most windows.  The second
pass counts exactly the windows that the sketch lets through and keeps the
place of those that occur once after all.  The last pass rebuilds the same
candidates beside the texts and removes all but those: so no list of the
occurrences of a frequent passage is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import add_columns, row_chunks, text_bytes, without
from ledgerlake.llm.rolling import WindowHash, anchors, changes
from ledgerlake.llm.sketches import CounterSets, can_repeat, counter_bits, repeated_anchors
from ledgerlake.operators.materialize import store_columns

ANCHOR_WORDS = 8
MEAN_WORD_BYTES = 6

FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]


class Words:
    """Words (runs of bytes other than space and 0x09-0x0D) of consecutive rows of a text column."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data[offsets[0]: offsets[-1]]
        self.rows = offsets - offsets[0]
        n = len(self.data)
        ink = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        begin = ink.copy()
        edge = self.rows[:-1][self.rows[:-1] < n]
        begin[1:] &= ~ink[:-1]
        begin[edge] = ink[edge]
        end = np.zeros(n + 1, bool)
        end[1:] = ink
        end[:-1][ink] = False
        after = self.rows[1:]
        end[after[after > 0]] |= ink[after[after > 0] - 1]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(end)
        #: first word of each row, and the number of all words
        self.first = np.searchsorted(self.starts, self.rows)

    def hashes(self, letters: WindowHash) -> np.ndarray:
        return letters.spans(letters.sums(letters.bytes[self.data]), self.starts, self.ends)

    def whole_windows(self, length: int) -> np.ndarray:
        """Starts of the windows that lie in one row."""
        n = np.diff(self.first)
        room = np.maximum(n - length + 1, 0)
        shift = np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room)
        return np.arange(room.sum()) + shift


class WordWindows:
    """Windows of ``length`` words: their hashes and the anchors they are counted under."""

    def __init__(self, length: int):
        self.length, self.part = length, min(ANCHOR_WORDS, length)
        self.letters, self.sequence, self.second = WindowHash(1), WindowHash(2), WindowHash(3)

    def anchored(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the words, starts of the windows, the anchor position of each, hashes of all possible anchors."""
        hashed = words.hashes(self.letters)
        starts = words.whole_windows(self.length)
        parts = self.sequence.windows(self.sequence.sums(hashed), self.part)
        place = anchors(parts, self.length - self.part + 1)
        return hashed, starts, place[starts] if len(starts) else starts, parts

    def sketched(self, column: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = text_bytes(column)
        for a, b in row_chunks(offsets):
            _, _, place, parts = self.anchored(Words(data, offsets[a: b + 1]))
            yield parts[place[changes(place)]]

    def candidates(self, words: Words, sets: CounterSets) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows that the sketch lets through, and the hashes of all words."""
        hashed, starts, place, parts = self.anchored(words)
        if not len(starts):
            return starts, hashed
        own = changes(place)
        passed = can_repeat(parts[place[own]], sets)
        return starts[np.repeat(passed, np.diff(np.append(own, len(place))))], hashed


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, plus ``n_words`` and ``n_removed``.

    A passage is cut from its first word to its last; all around it, white space
    included, stays as it was.  Null texts become empty; texts without words
    count zero words; a text shorter than a window keeps all its words.  A repeated row counts as a
    second occurrence of its windows.  Input columns named like the two counts
    are replaced.
    """
    docs = without(docs, ["n_words", "n_removed", "_key", "_check", "_single"])
    windows = WordWindows(window)
    spacing = MEAN_WORD_BYTES * (window - min(ANCHOR_WORDS, window) + 2) / 2
    sets = repeated_anchors(docs, text, windows.sketched, counter_bits(docs, text, spacing), rows=2)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, checks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            data, offsets = text_bytes(batch.column(2))
            for a, b in row_chunks(offsets):
                words = Words(data, offsets[a: b + 1])
                starts, hashed = windows.candidates(words, sets.value)
                if not len(starts):
                    continue
                row = np.searchsorted(words.first, starts, side="right") - 1
                found = [h.spans(h.sums(hashed), starts, starts + window).view(np.int64) for h in (windows.sequence, windows.second)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, found), pa.array(keys[a + row]), pa.array(checks[a + row]), pa.array((starts - words.first[row]).astype(np.int32))],
                    names=["h1", "h2", "_key", "_check", "place"])

    # Ids can be missing or reused, so places belong to the text: a window that occurs once lies in a text that occurs once.
    # The id only spreads the copies of a frequent text.
    keyed = docs.withColumn("_key", F.xxhash64(id_column, F.lit(1), text)).withColumn("_check", F.xxhash64(text, id_column))
    single = store_columns(
        keyed.select("_key", "_check", text).mapInArrow(listed, "h1 long, h2 long, _key long, _check long, place int")
        .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in ("_key", "_check", "place")])
        .where("n = 1").groupBy("_key", "_check").agg(F.collect_list("place").alias("_single"))
    )

    def removed(column: pa.Array, once: pa.Array) -> list:
        data, offsets = text_bytes(column)
        lists = once.fill_null([]) if once.null_count else once
        ends = lists.offsets.to_numpy()
        places = lists.values.to_numpy(zero_copy_only=False)
        texts, n_words, n_removed = [], [], []
        for a, b in row_chunks(offsets):
            words = Words(data, offsets[a: b + 1])
            starts, _ = windows.candidates(words, sets.value)
            n = len(words.starts)
            repeated = np.zeros(n, bool)
            repeated[starts] = True
            own = places[ends[a]: ends[b]] + np.repeat(words.first[:-1], np.diff(ends[a: b + 1]))
            repeated[own] = False
            cover = np.zeros(n + window, np.int32)
            at = np.flatnonzero(repeated)
            cover[at] += 1
            cover[at + window] -= 1
            stays = np.cumsum(cover)[:n] == 0
            n_words.append(np.diff(words.first))
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(~stays)])[words.first]))
            texts += rest_of_texts(words, stays)
        if not texts:
            return [pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.int64())]
        return [pa.array(texts, pa.string()), np.concatenate(n_words), np.concatenate(n_removed)]

    return add_columns(keyed.join(single, ["_key", "_check"], "left"), [T.StructField(text, T.StringType()), *FIELDS],
                       [text, "_single"], removed, drop=("_key", "_check", "_single"))


def rest_of_texts(words: Words, stays: np.ndarray) -> list[str]:
    """The text of each row without the words that go and the white space between two of them."""
    gone = np.flatnonzero(~stays)
    begin, end = words.starts[gone], words.ends[gone]
    row = np.searchsorted(words.first, gone, side="right") - 1
    joint = np.flatnonzero((gone[1:] == gone[:-1] + 1) & (row[1:] == row[:-1]))
    end[joint] = begin[joint + 1]
    step = np.zeros(len(words.data) + 1, np.int32)
    step[begin] += 1
    step[end] -= 1
    keep = np.cumsum(step)[:-1] == 0
    kept = words.data[keep].tobytes()
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.rows]
    return [kept[x:y].decode() for x, y in zip(bounds[:-1], bounds[1:], strict=True)]


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of the words that stay of every document, joined by one space, once passages of 35 repeated words are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    joined = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
