"""Repair of conversations whose turns do not alternate: the cheapest edits that give an optional system turn and pairs of user and assistant.

The edits of a conversation are a shortest path through a lattice of turns and
of the role that came last.  Every node has a price, a lower bound of the cost
from there on.  A path starts at a node and is extended along an arc that its
prices pay for exactly; where there is none, the node's price rises and the
path is contracted.  Paths start from the last turn to the first, so that each
ends as soon as it meets a node with a final price.  Of the arcs that final
prices pay for, the one whose edit comes first in the alphabet is followed.

Turns are sorted and streamed, and a conversation is never held: a worker keeps
a few bytes for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.columns import in_batches

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
NONE, SYSTEM, USER, ASSISTANT = range(4)  # the role that came last
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWERS = {"su", "ua", "au"}
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
SPACES = " \t\n\x0b\x0c\r"
END, ABOVE = -1, 4  # states of the next turn are numbered from ABOVE on

PLAN_FIELDS = [
    *[T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], T.StructField("audit", T.StringType()),
]
TURN_FIELDS = [
    T.StructField("place", T.LongType()), T.StructField("edit", T.StringType()), T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
]


def next_speaker(last: int) -> int:
    return ASSISTANT if last == USER else USER


def arcs_from(last: int, role: int, fault: int) -> Iterator[tuple[str, int, int]]:
    """Edits possible at a turn after the role ``last``: (edit, cost, node it leads to), in the order of their letters."""
    if role == END:
        if last in (NONE, ASSISTANT):
            yield "", 0, ABOVE
        yield INSERT, INSERT_COST, next_speaker(last)
        return
    yield DELETE, DELETE_COST, ABOVE + last
    yield INSERT, INSERT_COST, next_speaker(last)
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role == next_speaker(last) or role == SYSTEM and last == NONE:
            yield KEEP, extra, ABOVE + role
        yield REROLE, REROLE_COST + extra, ABOVE + next_speaker(last)


@cache
def settle(role: int, fault: int, onward: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[str, ...]]:
    """Final prices of a turn's nodes, given those of the next turn, as their least and what each is above it; and the edit to take at each."""
    arcs = [list(arcs_from(last, role, fault)) for last in range(ABOVE)]
    prices = [min(onward)] * ABOVE + list(onward)
    final = set(range(ABOVE, len(prices)))
    for origin in range(ABOVE):
        path = [origin]
        while path[-1] not in final:
            node = path[-1]
            least, to = min((cost + prices[to], to) for _, cost, to in arcs[node])
            if prices[node] < least:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        final.update(path)
    edits = tuple(next(edit for edit, cost, to in arcs[node] if prices[node] == cost + prices[to]) for node in range(ABOVE))
    least = min(prices[:ABOVE])
    return least, tuple(p - least for p in prices[:ABOVE]), edits


def cheapest_edits(roles: bytes, faults: bytes) -> tuple[int, str]:
    """Least cost and its edits, of equally cheap ones those first in ASCII order, for turns given by role and first fault."""
    cost, prices, last_edits = settle(END, 0, (0,))
    choices = [last_edits]
    for role, fault in zip(reversed(roles), reversed(faults)):
        risen, prices, edits = settle(role, fault, prices)
        cost += risen
        choices.append(edits)
    out, last, at = [], NONE, 0
    while edit := choices[-1 - at][last]:
        out.append(edit)
        if edit == INSERT or edit == REROLE:
            last = next_speaker(last)
        elif edit == KEEP:
            last = roles[at]
        at += edit != INSERT
    return cost + prices[NONE], "".join(out)


class Conversation:
    """What is known of a conversation while its turns pass by."""

    def __init__(self):
        self.roles, self.faults = bytearray(), bytearray()
        self.first = self.latest = None
        self.distinct = self.illegal = 0
        self.initial = None

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.distinct += 1
        if self.initial is not None and self.initial + initial not in FOLLOWERS:
            self.illegal += 1
        self.initial = initial
        self.roles.append(INITIALS.get(initial, NONE))
        self.faults.append(fault)

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.distinct
        return gaps, *map(self.faults.count, (BLANK, DUPLICATE, TRUNCATED)), self.illegal, *cheapest_edits(self.roles, self.faults)


def text_digest(text: str) -> Column:
    return F.unhex(F.md5(F.col(text).cast("binary")))


def named(turns: DataFrame, id_column: str) -> DataFrame:
    return turns.select(F.col(id_column).alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))


def plan_repairs(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Faults of each conversation of ``turns`` (id, ``turn``, ``role``, ``text``) and its cheapest repair.

    Turns count in the order of ``turn``, nulls first, then of role and text.
    ``gaps`` are missing turn numbers.  The first fault of a turn counts:
    ``blank`` (only white space), ``duplicate`` (role and text were there
    before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end).  ``illegal``
    counts neighbours other than system-user, user-assistant and assistant-user.

    ``audit`` holds the letters of the edits in order: Keep is free, Rerole (to
    user or assistant) costs 3, Delete 4 and Insert (an empty turn) 3; a
    truncated turn that stays costs 3 more, and blank and duplicate turns must
    go.  ``cost`` is their sum.  A null role or text is empty; null ids are one
    conversation; no turns give no rows.
    """
    ink = F.rtrim("text", F.lit(SPACES))
    fault = F.when(ink == "", BLANK).when(F.right(ink, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    rows = named(turns, id_column).select("conv_id", "turn", "role", text_digest("text").alias("digest"), fault.alias("fault"))
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    seen = rows.repartition(tasks, "conv_id").withColumn("copy", F.row_number().over(copies))
    ordered = seen.sortWithinPartitions("conv_id", "turn", "role", "digest", "copy").select(
        "conv_id", "turn", F.substring("role", 1, 1), F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    id_type = rows.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", id_type), *PLAN_FIELDS])

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, conversation = None, None
        for batch in batches:
            for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation is None or conv_id != now:
                    if conversation:
                        yield now, *conversation.result()
                    now, conversation = conv_id, Conversation()
                conversation.add(turn, initial, fault)
        if conversation:
            yield now, *conversation.result()

    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(lambda batches: in_batches(planned(batches), arrow), schema)


def repaired_turns(turns: DataFrame, plans: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The turns that ``plan_repairs`` leaves of ``turns``: ``conv_id``, ``place`` (from 0), ``edit``, ``turn``, ``role`` and ``text``.

    Inserted turns have no number and an empty text.  The rows of a conversation
    follow each other in their order, in one partition.
    """
    # the plan of a conversation comes before its turns
    texts = named(turns, id_column).select("conv_id", F.lit("").alias("audit"), F.lit(1).alias("part"), "turn", "role", "text", text_digest("text").alias("digest"))
    heads = plans.select("conv_id", "audit", F.lit(0).alias("part"))
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.unionByName(heads, allowMissingColumns=True).repartition(tasks, "conv_id").sortWithinPartitions(
        "conv_id", "part", "turn", "role", "digest").drop("digest")
    schema = T.StructType([T.StructField("conv_id", ordered.schema["conv_id"].dataType), *TURN_FIELDS])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, audit, at, place, last = None, "", 0, 0, NONE
        for batch in batches:
            for conv_id, plan, part, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    now, audit, at, place, last = conv_id, plan, 0, 0, NONE
                else:
                    edit = audit[at]
                    at += 1
                    if edit != DELETE:
                        last = next_speaker(last) if edit == REROLE else INITIALS[role[0]]
                        yield conv_id, place, edit, turn, NAMES[last] if edit == REROLE else role, text
                        place += 1
                while audit[at: at + 1] == INSERT:
                    last = next_speaker(last)
                    yield now, place, INSERT, None, NAMES[last], ""
                    at, place = at + 1, place + 1

    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(lambda batches: in_batches(repaired(batches), arrow), schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation that ``repaired_turns`` returns, as lines of ``role:text``; read straight from it, without a shuffle between."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, running = None, None
        for batch in batches:
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if running:
                        yield now, running.hexdigest()
                    now, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
        if running:
            yield now, running.hexdigest()

    arrow = to_arrow_schema(schema)
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(lambda batches: in_batches(digested(batches), arrow), schema)
