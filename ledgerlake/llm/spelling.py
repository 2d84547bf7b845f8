"""Spelling variants: words that are one letter apart, gathered under their most frequent form.

Words are arranged in a trie by how often each letter occurs in them, one
letter a level.  One inserted, deleted or replaced letter leaves at most one
count too high and one too low, so a search through the trie may spend one
surplus and one deficit; the words that it reaches are compared letter by
letter.  Of two near words only one looks for the other: a search spends its
deficit first.

The top levels of the trie are cells that Spark deals to tasks.  A word is
stored in one cell and looked up in those within its budget.  A large cell is
cut into blocks of limited size that are searched one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.columns import in_batches
from ledgerlake.operators.materialize import broadcast_if_small, materialize, store_columns

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = "eaisrntolcdumpghbvfyqkzwjx"  # frequent letters first: their counts tell words apart early
LEVEL_OF = {letter: level for level, letter in enumerate(LEVELS)}
MOST_TOP_LEVELS = 12
BLOCK_WORDS = 1 << 16
LEAF_WORDS = 12
STORED, CLEAN, LESS, SPENT = range(4)  # a word in its own cell; a search that has spent nothing, its deficit, its surplus too
ROUTED = pa.schema({"cell": pa.binary(), "spent": pa.int8(), "word": pa.string(), "n": pa.int64()})
PAIRS = pa.schema({"word": pa.string(), "near": pa.string(), "near_n": pa.int64()})


def letter_counts(word: str) -> bytes:
    """How often the letters of each level occur, 255 at the most; other letters share the level of their code point."""
    counts = [0] * len(LEVELS)
    for letter in word:
        counts[LEVEL_OF.get(letter, ord(letter) % len(LEVELS))] += 1
    return bytes(counts) if len(word) < 256 else bytes(min(c, 255) for c in counts)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    longer = len(a) - len(b)
    if not -1 <= longer <= 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if at is None:
        return longer != 0
    return a[at + (longer >= 0):] == b[at + (longer <= 0):]


def grow(entries: list[tuple[int, bytes, str, int]], level: int):
    """A trie of (length, letter counts, word, occurrences) from ``level`` on; a branch of few words stays a list."""
    if len(entries) <= LEAF_WORDS or level == len(LEVELS):
        return entries
    branches = defaultdict(list)
    for entry in entries:
        branches[entry[1][level]].append(entry)
    return {count: grow(part, level + 1) for count, part in branches.items()}


def search(trie, entry: tuple[int, bytes, str, int], level: int, spent: int) -> Iterator[tuple[str, int]]:
    """Words of the trie one edit away from that of ``entry`` and before it in the order of entries, with their occurrences."""
    length, counts, word, _ = entry
    head, tail = word[:length // 2], word[length // 2:]  # a single edit leaves one of them as it is
    paths = [(trie, level, spent)]
    while paths:
        node, level, spent = paths.pop()
        if type(node) is list:
            for other in node:
                near = other[2]
                if (near.startswith(head) or near.endswith(tail)) and other < entry and one_edit_apart(word, near):
                    yield near, other[3]
            continue
        count = counts[level]
        if count in node:
            paths.append((node[count], level + 1, spent))
        if spent == CLEAN and count - 1 in node:
            paths.append((node[count - 1], level + 1, LESS))
        elif spent == LESS and count + 1 in node:
            paths.append((node[count + 1], level + 1, SPENT))


def reachable_cells(top: bytes) -> Iterator[tuple[bytes, int]]:
    """Cells of top counts within the budget, each with what was spent."""
    yield top, CLEAN
    for less in range(len(top)):
        if top[less]:
            lowered = top[:less] + bytes([top[less] - 1]) + top[less + 1:]
            yield lowered, LESS
            for more in range(less + 1, len(top)):
                if top[more] < 255:
                    yield lowered[:more] + bytes([top[more] + 1]) + lowered[more + 1:], SPENT


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts.

    Words are runs of ASCII letters and of the characters U+00C0 to U+00FF, of
    ``least_letters`` or more; only A-Z are lower-cased.  Null and empty texts
    have none.
    """
    runs = F.regexp_extract_all(text, F.lit(f"([A-Za-zÀ-ÿ]{{{least_letters},}})"), F.lit(1))
    as_written = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return as_written.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """Of each of the distinct ``words`` (``word``, ``n``) with near words: their number ``n_near`` and the most frequent one, ``near`` (``near_n``)."""
    depth = min(MOST_TOP_LEVELS, 3 + (words.count() // BLOCK_WORDS).bit_length())

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                top = letter_counts(word)[:depth]
                yield top, STORED, word, n
                for cell, spent in reachable_cells(top):
                    yield cell, spent, word, n

    routed = words.select("word", "n").mapInArrow(lambda batches: in_batches(dealt(batches), ROUTED), "cell binary, spent byte, word string, n long")
    stored = store_columns(routed)
    is_stored = F.col("spent") == STORED
    sizes = broadcast_if_small(stored.where(is_stored).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias("blocks")))
    blocks = F.when(is_stored, F.array(F.pmod(F.hash("word"), "blocks"))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        stored.join(sizes, "cell").withColumn("block", F.explode(blocks)).repartition(tasks, "cell", "block")
        .sortWithinPartitions("cell", "block", "spent").select("cell", "block", "spent", "word", "n")
    )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place, entries, trie = None, [], None
        for batch in batches:
            for cell, block, spent, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (cell, block) != place:
                    place, entries, trie = (cell, block), [], None
                entry = len(word), letter_counts(word), word, n
                if spent == STORED:
                    entries.append(entry)
                    continue
                if trie is None:
                    trie = grow(entries, depth)
                for near, near_n in search(trie, entry, depth, spent):
                    yield word, near, near_n
                    yield near, word, n

    pairs = placed.mapInArrow(lambda batches: in_batches(found(batches), PAIRS), "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of links (``word``, ``form``).

    Every pass doubles the length of the steps, and a form is several times as
    frequent as its word, so that few passes do.
    """
    steps = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(steps.join(onward, "root", "left"))
        steps = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            return steps


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words`` (``word``, ``n``; each word once) with the form that each is a variant of.

    Two words are near if one inserted, deleted or replaced code point turns
    one into the other.  ``n_near`` counts the near words.  ``form`` is the most
    frequent of them (of equal ones the first in code-point order) if it occurs
    at least ``ratio`` times (more than one) as often as the word, else null;
    ``form_n`` is its count.  ``root`` is what following the forms leads to:
    the word itself if it has no form.  No words give no rows.
    """
    words = store_columns(words.select("word", "n"))
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    formed = store_columns(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
