"""Removal of byte strings that an earlier document already holds.

Each byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id is removed; strings are judged on the input.

A count-min sketch rules out the strings that occur once.  What is left of each
document is cut into overlapping segments, one for each anchor, so that equal
strings always lie in segments with an equal anchor.  Distinct segments, each
with the first document that holds it, are dealt into groups by anchor.  In each
group a Burrows-Wheeler transform is built, and backward extension from
shorter to longer prefixes, stopped at ``length``, separates the suffixes that
share at least ``length`` bytes.  That gives the first document of every
string, and so the strings each document may keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import LAST_ID, add_columns, row_chunks, text_bytes, without
from ledgerlake.llm.rolling import WindowHash, anchors, changes
from ledgerlake.llm.sketches import CounterSets, can_repeat, counter_bits, repeated_anchors

ANCHOR_BYTES = 16
NO_TEXT = 0xFF  # a byte that UTF-8 never uses
GROUP_BYTES = 3 << 19
HEAD = 5  # bytes compared at once to begin with
TASK_SEGMENTS = 1 << 19
NOBODY = (LAST_ID + 1, 0)
EMPTY = np.zeros(0, np.int64)


class ByteStrings:
    """Strings of ``length`` bytes in rows of text, and the segments that hold those which can repeat."""

    def __init__(self, length: int):
        self.length, self.part = length, min(ANCHOR_BYTES, length)
        if length - self.part + 1 > 63:  # a segment's strings are told apart in one 64-bit mask
            self.part = length - 62
        self.hash = WindowHash(4)

    def anchored(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Prefix sums, starts of the strings that lie in one row, the anchor position of each, hashes of all possible anchors."""
        sums = self.hash.sums(self.hash.bytes[data])
        parts = self.hash.windows(sums, self.part)
        place = anchors(parts, self.length - self.part + 1)
        inside = np.ones(len(place), bool)
        for end in rows[1:-1]:
            inside[max(0, end - self.length + 1): end] = False
        starts = np.flatnonzero(inside)
        return sums, starts, place[starts], parts

    def sketched(self, column: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = text_bytes(column)
        for a, b in row_chunks(offsets):
            _, _, place, parts = self.anchored(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
            yield parts[place[changes(place)]]

    def segments(self, data: np.ndarray, rows: np.ndarray, sets: CounterSets) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and number of strings of each segment that the sketch lets through, its hash and its anchor's."""
        sums, starts, place, parts = self.anchored(data, rows)
        own = changes(place)
        if not len(own):
            return EMPTY, EMPTY, EMPTY, EMPTY, EMPTY
        count = np.diff(np.append(own, len(place)))
        anchor = parts[place[own]]
        passed = can_repeat(anchor, sets)
        begin, count, anchor = starts[own][passed], count[passed], anchor[passed]
        row = np.searchsorted(rows, begin, side="right") - 1
        return row, begin, count, self.hash.spans(sums, begin, begin + count + self.length - 1).view(np.int64), anchor.view(np.int64)


def first_bytes(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from every position as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    for i in range(width):
        key = (key << np.uint64(8)) | padded[i: i + len(data)]
    return key


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` bytes (or more) that start there, by doubling the compared length.

    Keys carry their position in the low bits, so that plain sorting does; that
    takes two ranks and a position in 64 bits, or up to 2**21 - 1 bytes.
    """
    n = len(data)
    bits = np.uint64(n.bit_length())
    place = np.arange(n, dtype=np.uint64)
    compared = HEAD
    key = first_bytes(data, compared)
    while True:
        if 3 * int(bits) < 64:
            ordered = np.sort((key << bits) | place)
            order = (ordered & np.uint64((1 << int(bits)) - 1)).astype(np.int32)
            ordered >>= bits
        else:
            order = np.argsort(key).astype(np.int32)
            ordered = key[order]
        if compared >= depth:
            return order
        rank = np.zeros(n + compared, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        key = (rank[:n] << bits) | rank[compared:]
        compared *= 2


def long_prefix_bounds(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Marks the places in ``order`` whose suffix shares fewer than ``length`` bytes with the one before.

    Common prefixes shorter than HEAD are read from the first bytes.  From
    there, intervals of suffixes that start with one string are extended by the
    byte before them, all strings of a length at once.  Where an interval ends
    at a place not marked yet, the common prefix there has exactly that many
    bytes; an interval that ends at a marked place leads to marked places only
    and is dropped.
    """
    n, head = len(data), min(HEAD, length)
    start = first_bytes(data, head)[order]
    marked = np.ones(n + 1, bool)
    marked[1:n] = start[1:] != start[:-1]
    bounds = np.flatnonzero(marked).astype(np.int32)
    start >>= np.uint64(8)
    fresh = np.append(start[1:] == start[:-1], False)[bounds[1:] - 1]
    left, right = bounds[:-1][fresh], bounds[1:][fresh] - 1

    before = data[order - 1]  # the Burrows-Wheeler transform; the first byte follows the last
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    lf = np.empty(n, np.int32)
    lf[by_byte] = np.arange(n, dtype=np.int32)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    for _ in range(head, length):
        if not len(left):
            break
        size = right - left + 1
        at = np.arange(size.sum(), dtype=np.int32) + np.repeat(left - (np.cumsum(size) - size).astype(np.int32), size)
        new_left = np.sort(lf[at[previous[at] < np.repeat(left, size)]])
        new_right = np.sort(lf[at[following[at] > np.repeat(right, size)]])
        fresh = ~marked[new_right + 1]
        marked[new_right + 1] = True
        left, right = new_left[fresh], new_right[fresh]
    return marked[:n]


def first_holders(segments: list[bytes], holder: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings start that a segment of an earlier document holds too.

    Returns the start of each segment in all their bytes joined, and a mark for each of these bytes.
    """
    data = np.frombuffer(b"".join(s + b"\xff" for s in segments), np.uint8)
    ends = np.cumsum([len(s) + 1 for s in segments])
    starts = np.concatenate([[0], ends[:-1]])
    order = suffix_order(data, length)
    shared = np.flatnonzero(long_prefix_bounds(data, order, length))
    owner = np.repeat(holder, np.diff(np.append(starts, len(data))))
    room = np.repeat(ends - 1, np.diff(np.append(starts, len(data)))) - np.arange(len(data))
    first = np.minimum.reduceat(np.where(room >= length, owner, LAST_ID)[order], shared)
    earliest = np.empty(len(data), np.int64)
    earliest[order] = np.repeat(first, np.diff(np.append(shared, len(data))))
    return starts, (room >= length) & (earliest < owner)


def remove_known_strings(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``docs`` plus ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``spans`` (maximal removed runs, [start, end) in bytes).

    Null texts count as empty; a text shorter than ``length`` keeps all its
    bytes.  Of documents with equal ids none is earlier; documents without an
    id come last.  Input columns named like an output are replaced.
    """
    fields = [T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
              T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())))]
    docs = without(docs, [*(f.name for f in fields), "_key", "_own"])
    strings = ByteStrings(length)
    sets = repeated_anchors(docs, text, strings.sketched, counter_bits(docs, text, (length - strings.part + 2) / 2), rows=1)
    keyed = docs.withColumn("_key", F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments with their first holder, each once for up to TASK_SEGMENTS distinct ones of a task."""
        first: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column(1))
            for a, b in row_chunks(offsets):
                part = data[offsets[a]: offsets[b]]
                row, begin, count, _, anchor = strings.segments(part, offsets[a: b + 1] - offsets[a], sets.value)
                raw = part.tobytes()
                for s, e, held in zip(begin.tolist(), (begin + count + length - 1).tolist(), zip(keys[a + row].tolist(), (anchor >> 32).tolist(), strict=True), strict=True):
                    segment = raw[s:e]
                    if held < first.get(segment, NOBODY):
                        first[segment] = held
                if len(first) >= TASK_SEGMENTS:
                    yield listed(first)
                    first = {}
        if first:
            yield listed(first)

    def listed(first: dict[bytes, tuple[int, int]]) -> pa.RecordBatch:
        holder, anchor = zip(*first.values(), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(anchor, pa.int32()), pa.array(first.keys(), pa.binary()), pa.array(holder, pa.int64())], names=["anchor", "segment", "_key"])

    def own_strings(rows: list[tuple[np.ndarray, list[bytes], np.ndarray]]) -> pa.RecordBatch:
        """What the first holder of each segment must remove of it."""
        first: dict[bytes, int] = {}
        group: dict[bytes, int] = {}
        for anchor, part, holders in rows:
            for place, segment, held in zip(anchor.tolist(), part, holders.tolist(), strict=True):
                if held < first.get(segment, LAST_ID + 1):
                    first[segment] = held
                    group[segment] = place
        segments, holder = list(first), np.fromiter(first.values(), np.int64, len(first))
        size = np.fromiter(map(len, segments), np.int64, len(segments))
        ends = np.cumsum(size)
        hashed = strings.hash.spans(strings.hash.sums(strings.hash.bytes[np.frombuffer(b"".join(segments), np.uint8)]), ends - size, ends)
        masks = np.zeros(len(segments), np.int64)
        _, number, members = np.unique(np.fromiter(group.values(), np.int64, len(group)), return_inverse=True, return_counts=True)
        several = np.flatnonzero(members[number] > 1)  # the only segment of an anchor has no other to share a string with
        if len(several):
            starts, known = first_holders([segments[i] for i in several.tolist()], holder[several], length)
            for i in range(length - strings.part + 1):
                inside = size[several] - length >= i
                masks[several[inside]] |= known[starts[inside] + i].astype(np.int64) << i
        return pa.RecordBatch.from_arrays([pa.array(holder), pa.array(hashed.view(np.int64)), pa.array(masks)], names=["_key", "h", "known"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by anchor; groups are closed between anchors, at about GROUP_BYTES."""
        held, size, last = [], 0, None
        for batch in batches:
            anchor, holder = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            segments = batch.column(1).to_pylist()
            begin = 0
            for end in [*changes(anchor)[1:].tolist(), len(anchor)]:
                if held and size >= GROUP_BYTES and anchor[begin] != last:
                    yield own_strings(held)
                    held, size = [], 0
                last = anchor[end - 1]
                held.append((anchor[begin:end], segments[begin:end], holder[begin:end]))
                size += sum(map(len, segments[begin:end]))
                begin = end
        if held:
            yield own_strings(held)

    own = (
        keyed.select("_key", text).mapInArrow(cut, "anchor int, segment binary, _key long")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(grouped, "_key long, h long, known long")
        .groupBy("_key").agg(F.collect_list(F.struct("h", "known")).alias("_own"))
    )

    def removed(column: pa.Array, own: pa.Array) -> list:
        data, offsets = text_bytes(column)
        lists = own.fill_null([]) if own.null_count else own
        ends = lists.offsets.to_numpy()
        hashes, masks = (lists.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        kept, n_removed, spans = [], [], []
        for a, b in row_chunks(offsets):
            part, rows = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
            row, begin, count, hashed, _ = strings.segments(part, rows, sets.value)
            known = masks_of(row, hashed, hashes[ends[a]: ends[b]], masks[ends[a]: ends[b]], ends[a: b + 1] - ends[a])
            step = np.zeros(len(part) + length + 1, np.int32)
            for i in range(length - strings.part + 1):
                at = begin[(count > i) & (known >> i & 1 == 1)] + i
                step[at] += 1
                step[at + length] -= 1
            gone = np.cumsum(step)[: len(part)] > 0
            edge = np.zeros(len(part) + 1, bool)
            edge[rows[:-1]] = True
            first = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
            last = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
            of = np.searchsorted(first, rows)
            left = part[~gone].tobytes()
            total = np.concatenate([[0], np.cumsum(gone)])[rows]
            stays = rows - total
            n_removed.append(np.diff(total))
            for i in range(b - a):
                kept.append(left[stays[i]: stays[i + 1]])
                spans.append((np.stack([first[of[i]: of[i + 1]], last[of[i]: of[i + 1]]], 1) - rows[i]).tolist())
        return [pa.array(kept, pa.binary()), np.diff(offsets), np.concatenate(n_removed or [EMPTY]), pa.array(spans, pa.list_(pa.list_(pa.int64())))]

    return add_columns(keyed.join(own, "_key", "left"), fields, [text, "_own"], removed, drop=("_key", "_own"))


def masks_of(row: np.ndarray, hashed: np.ndarray, own: np.ndarray, masks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Strings to remove from each segment: the listed ones of a row's own segments, all of any other."""
    known = np.full(len(row), -1, np.int64)
    if not len(own) or not len(row):
        return known
    own_row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort((own, own_row))
    everything = np.concatenate([np.stack([own_row[order], own[order]], 1), np.stack([row, hashed], 1)])
    _, number = np.unique(everything, axis=0, return_inverse=True)
    number = number.reshape(-1)
    table = np.full(number.max() + 1, -1, np.int64)
    table[number[: len(own)]] = masks[order]
    return table[number[len(own):]]


def known_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of the bytes that stay of every document once strings of 50 bytes known from earlier documents are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_known_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
