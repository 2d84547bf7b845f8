"""Documents that hold passages of a benchmark, exactly or with edits.

A random walk embeds a string so that edits become differing positions: it
copies the string and stays on or moves past each character as a random bit for
the step and the character says.  Walks start from every word.  Equal samples of
embedded positions are a hit; two hits of one item in a window of its size make
a candidate.  The number of walks follows from the edits that a passage may
have: copies of the items with so many edits must be found.  Candidates are
verified by their edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import add_columns, row_chunks, text_bytes, without
from ledgerlake.llm.repeated_words import Words
from ledgerlake.llm.rolling import WindowHash

STEPS, SAMPLED = 32, 9
SAMPLES = 2  # taken of each walk
MOST_WALKS = 32
KINDS = 3  # letters replaced, left out, inserted
TRIED_ITEMS = 300  # items whose edited copies show how many walks are needed
CELL_BITS = 22
GROUPED = 64  # hits whose items begin so close together belong to one window
PIECE = 64
BLOCK_ITEMS = 20_000
BLOCK_WINDOWS = 4096
USUAL_SHARE = 0.4  # of the hits of edited copies, what makes a candidate

FOUND = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType()), T.StructField("first_word", T.LongType())]))


def normalized(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with ASCII letters in lower case, each followed by one space: the bytes, the start of each word, the bounds of the rows."""
    size = words.ends - words.starts + 1
    starts = np.cumsum(size) - size
    total = int(size.sum())
    at = np.arange(total) + np.repeat(words.starts - starts, size)
    data = np.append(words.data, np.uint8(32))[at]
    data[starts + size - 1] = 32
    data[(data >= 65) & (data <= 90)] += 32
    return data, starts, np.append(starts, total)[words.first]


def edit_distance(item: bytes, text: bytes) -> tuple[int, int]:
    """Least number of edits between ``item`` and any part of ``text``, and the end of that part, by bit-parallel dynamic programming."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    up, down, distance, least = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (~(across | up) & full), up & across
        distance += bool(right & top) - bool(left & top)
        least = min(least, (distance, end))
        right, left = right << 1 & full, left << 1 & full
        stays = equal | down
        up, down = left | (~(stays | right) & full), right & stays
    return least


def piece_distances(items: list[bytes], windows: list[bytes]) -> np.ndarray:
    """A lower bound of the distance between each item and any part of its window: the distances of the item's pieces of 64 bytes, added up.

    All pieces go through the dynamic program side by side, a bit for each byte.
    """
    distinct = {item: n for n, item in enumerate(dict.fromkeys(items))}
    number = [-(-len(item) // PIECE) for item in distinct]
    pieces = [item[at: at + PIECE] for item in distinct for at in range(0, len(item), PIECE)]
    letters = np.frombuffer(b"".join(p.ljust(PIECE, b"\0") for p in pieces), np.uint8).reshape(-1, PIECE)
    masks = np.zeros((len(pieces), 256), np.uint64)
    for bit in range(PIECE):
        masks[np.arange(len(pieces)), letters[:, bit]] |= np.uint64(1 << bit)
    masks[:, 0] = 0
    which = np.array([distinct[item] for item in items])
    size = np.array(number)[which]
    owner = np.repeat(np.arange(len(items)), size)
    rows = np.repeat((np.cumsum(number) - number)[which] - np.cumsum(size) + size, size) + np.arange(size.sum())  # the piece of each line of the program
    longest = max(map(len, windows))
    text = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in windows), np.uint8).reshape(-1, longest)
    last = np.array([len(p) - 1 for p in pieces], np.uint64)[rows]
    distance = last.astype(np.int64) + 1
    least, one = distance.copy(), np.uint64(1)
    up, down, table = np.full(len(rows), ~np.uint64(0)), np.zeros(len(rows), np.uint64), masks.ravel()
    for column in np.ascontiguousarray(text.T):
        equal = table[rows * 256 + column[owner]]
        across = (((equal & up) + up) ^ up) | equal
        stays = equal | down
        right, left = down | ~(across | up), up & across
        distance += ((right >> last) & one).astype(np.int64) - ((left >> last) & one).astype(np.int64)
        np.minimum(least, distance, out=least)
        right, left = right << one, left << one
        up, down = left | ~(stays | right), right & stays
    return np.bincount(owner, least, len(items))


def edited(text: bytes, error: float) -> list[bytes]:
    """The text with letters replaced, left out and inserted, each evenly spread over ``error`` of its length."""
    every = max(2, math.ceil(1 / error)) if error > 0 else len(text) + 1
    letters = [text[at: at + 1] for at in range(len(text))]
    changes = (lambda c: b"#", lambda c: b"", lambda c: c + b"#")
    return [b"".join(change(c) if at % every == every - 1 else c for at, c in enumerate(letters)) for change in changes]


class Items:
    """Benchmark items, indexed for the search in a worker."""

    def __init__(self, items: list[tuple[int, str]], error: float, recall: float, shortest: int):
        self.error = error
        split = [(i, *normalized(self.words(t))) for i, t in items]
        split = [(i, data.tobytes()[:-1], starts) for i, data, starts, _ in split if len(starts)]
        # items too short for a changed copy to mean anything are looked for as they are
        self.exact = defaultdict(dict)
        for i, text, _ in split:
            if len(text) < shortest:
                self.exact[len(text)].setdefault(text, []).append(i)
        self.letters = WindowHash(12)
        self.whole = {size: np.sort(self.window_hashes(np.frombuffer(b"".join(texts), np.uint8), size)[::size]) for size, texts in self.exact.items()}
        split = [x for x in split if len(x[1]) >= shortest]
        self.ids, self.texts = [i for i, _, _ in split], [t for _, t, _ in split]
        self.walks: list[tuple] = []
        if not split:
            return
        padded = [t + bytes(STEPS + 1) for t in self.texts]
        base = np.cumsum([0, *map(len, padded)])
        data = np.frombuffer(b"".join(padded), np.uint8)
        place = np.concatenate([starts for _, _, starts in split]).astype(np.int64)
        item = np.repeat(np.arange(len(split)), [len(starts) for _, _, starts in split])
        tried = np.unique(np.linspace(0, len(split) - 1, TRIED_ITEMS).astype(int))
        copies = [(k, copy) for k in tried.tolist() for copy in edited(self.texts[k], error)]
        texts = np.frombuffer(b"".join(c for _, c in copies), np.uint8)
        words = Words(texts, np.cumsum([0, *(len(c) for _, c in copies)]))
        wanted = {(row, k) for row, (k, _) in enumerate(copies)}
        random = np.random.default_rng(11)
        lengths = np.array([len(t) for t in self.texts])
        self.spread = np.maximum(GROUPED, error * lengths).astype(np.int64)
        self.votes, found = np.full(len(split), 2), np.zeros(KINDS)
        while len(self.walks) < MOST_WALKS and found.min() < recall * len(tried):  # of each kind of edit
            moves = random.integers(0, 2, (STEPS, 256))
            samples = [set(random.choice(STEPS, SAMPLED, replace=False).tolist()) for _ in range(SAMPLES)]
            tables = []
            for hashes in self.embedded(data, base[item] + place, moves, samples):
                order = np.argsort(hashes, kind="stable")
                cells = np.zeros(1 << CELL_BITS, bool)
                cells[hashes >> np.uint64(64 - CELL_BITS)] = True
                tables.append((cells, hashes[order], item[order], place[order]))
            self.walks.append((moves, samples, tables))
            # long items have more hits, so they must also show more of them: half of what is usual for edited copies
            row, item_hit, _ = self.hits(words, *normalized(words)[:2])
            usual = np.sum(item_hit == np.array([k for k, _ in copies])[row]) / sum(len(self.texts[k]) for k, _ in copies)
            self.votes = np.maximum(2, (usual * lengths * USUAL_SHARE).astype(np.int64))
            found = np.bincount([r % KINDS for r, _ in wanted & {(r, k) for r, k, _ in self.candidates(words, *normalized(words)[:2])}], minlength=KINDS)

    @staticmethod
    def words(text: str) -> Words:
        data = np.frombuffer(text.encode(), np.uint8)
        return Words(data, np.array([0, len(data)]))

    def window_hashes(self, data: np.ndarray, size: int) -> np.ndarray:
        return self.letters.windows(self.letters.sums(self.letters.bytes[data]), size)

    @staticmethod
    def embedded(data: np.ndarray, starts: np.ndarray, moves: np.ndarray, samples: list[set[int]]) -> list[np.ndarray]:
        """Hashes of the samples of embedded positions, for the walk from each start."""
        at, out = starts.astype(np.int64), [np.zeros(len(starts), np.uint64) for _ in samples]
        letter, step_by = np.empty(len(at), np.uint8), np.empty(len(at), np.int64)
        for step in range(max(map(max, samples)) + 1):
            np.take(data, at, out=letter, mode="clip")
            for chosen, hashes in zip(samples, out, strict=True):
                if step in chosen:
                    hashes += letter
                    hashes *= np.uint64(0x9E3779B97F4A7C15)
            np.take(moves[step], letter, out=step_by, mode="clip")
            at += step_by
        return out

    def hits(self, words: Words, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and where in ``text`` the item would begin for every word that some walk finds in the item; sorted."""
        padded = np.concatenate([text, np.zeros(STEPS + 1, np.uint8)])
        hits = [np.zeros((3, 0), np.int64)]
        for moves, samples, tables in self.walks:
            for embedded, (cells, hashes, item, place) in zip(self.embedded(padded, starts, moves, samples), tables, strict=True):
                likely = np.flatnonzero(cells[embedded >> np.uint64(64 - CELL_BITS)])
                first, last = (np.searchsorted(hashes, embedded[likely], side) for side in ("left", "right"))
                size = last - first
                entry = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                word = np.repeat(likely, size)
                hits.append(np.stack([item[entry], starts[word] - place[entry], word]))
        item, begin, word = np.concatenate(hits, 1)
        row = np.searchsorted(words.first, word, side="right") - 1
        order = np.lexsort((word, begin, item, row))
        row, item, begin, word = row[order], item[order], begin[order], word[order]
        again = (row[1:] == row[:-1]) & (item[1:] == item[:-1]) & (begin[1:] == begin[:-1]) & (word[1:] == word[:-1])  # by another walk
        first = np.append(True, ~again)[: len(row)]
        return row[first], item[first], begin[first]

    def candidates(self, words: Words, text: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """Row, item and about where in ``text`` the item would begin, wherever enough words point to the same window."""
        row, item, begin = self.hits(words, text, starts)
        if not len(row):
            return []
        last = np.arange(len(row)) + self.votes[item] - 1
        at = np.flatnonzero(last < len(row))
        last = last[at]
        at = at[(row[last] == row[at]) & (item[last] == item[at]) & (begin[last] - begin[at] <= self.spread[item[at]])]
        return sorted(set(zip(row[at].tolist(), item[at].tolist(), (begin[at] // GROUPED * GROUPED).tolist(), strict=True)))

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """Items found in each row, with the least distance and the word where it begins."""
        words = Words(data, offsets)
        text, starts, rows = normalized(words)
        raw, best = text.tobytes(), {}
        windows = []
        for r, item, begin in self.candidates(words, text, starts) if len(starts) else []:
            most = int(self.error * len(self.texts[item]))
            low, room = max(int(rows[r]), begin - most), begin + GROUPED + int(self.spread[item]) + most
            windows.append((r, item, most, low, room - low, raw[low: min(room + len(self.texts[item]), int(rows[r + 1]))]))
        for at in range(0, len(windows), BLOCK_WINDOWS):
            block = windows[at: at + BLOCK_WINDOWS]
            # over half of an item is enough to rule out nearly all windows
            heads = [self.texts[item][: -(-len(self.texts[item]) * 5 // (8 * PIECE)) * PIECE] for _, item, *_ in block]
            bounds = piece_distances(heads, [window[: room + len(head)] for head, (*_, room, window) in zip(heads, block, strict=True)])
            for (r, item, most, low, _, window), bound in zip(block, bounds.tolist(), strict=True):
                if bound > most:
                    continue
                distance, end = edit_distance(self.texts[item], window)
                if distance <= most:
                    word = int(np.abs(starts[words.first[r]: words.first[r + 1]] - (low + end - len(self.texts[item]))).argmin())
                    key = r, self.ids[item]
                    best[key] = min(best.get(key, (most + 1, 0)), (distance, word))
        for size, texts in self.exact.items():
            if len(text) < size:
                continue
            hashes = self.window_hashes(text, size)
            inside = np.flatnonzero(starts < len(hashes))
            for word in inside[np.isin(hashes[starts[inside]], self.whole[size])].tolist():
                begin, r = int(starts[word]), int(np.searchsorted(words.first, word, side="right")) - 1
                if begin + size < rows[r + 1] and raw[begin + size] == 32:
                    for i in texts.get(raw[begin: begin + size], ()):
                        best[r, i] = min(best.get((r, i), (1, 0)), (0, word - int(words.first[r])))
        out: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        for (r, item), (distance, word) in sorted(best.items()):
            out[r].append({"item_id": item, "distance": distance, "first_word": word})
        return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                            error: float = 0.2, recall: float = 0.9, shortest: int = 40) -> DataFrame:
    """``docs`` plus ``leaks``: the benchmark items that occur in ``text``, each with its edit distance and the word it begins with (to within the edits).

    An item occurs where the distance is at most ``error`` of its length;
    letter case (ASCII) and white space make no difference.  Of passages with
    as many edits as that, evenly spread and of whatever kind, the share
    ``recall`` is found, and more of those with fewer.  Items shorter than ``shortest`` bytes count only
    where they occur unchanged, as whole words.  Items without an id or without
    words are left out.  Null and empty texts hold none, and no documents give
    no rows.  The benchmark is searched
    for in blocks, so its size is not bound to a worker's memory.  An input
    column ``leaks`` is replaced.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("passage")).dropna().distinct()
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    found = without(docs, ["leaks", "_leaks"]).withColumn("leaks", F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "passage").collect()
        sent = docs.sparkSession.sparkContext.broadcast(Items([(r.item, r.passage) for r in part], error, recall, shortest))

        def searched(column: pa.Array, sent=sent) -> list:
            data, offsets = text_bytes(column)
            return [pa.array([x for a, b in row_chunks(offsets) for x in sent.value.search(data, offsets[a: b + 1])], pa.list_(pa.struct(
                [("item_id", pa.int64()), ("distance", pa.int32()), ("first_word", pa.int64())])))]

        found = add_columns(found, [T.StructField("_leaks", FOUND)], [text], searched)
        found = found.withColumn("leaks", F.concat(F.coalesce("leaks", F.array().cast(FOUND)), "_leaks")).drop("_leaks")
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item, its edit distance and where it begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
