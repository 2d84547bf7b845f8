"""Byte-level BPE by prefixes: every prefix of a piece has one valid last token.

Of all tokens that end a prefix, exactly one follows the encoding of what is
before it such that byte pair merging would yield the same tokens.  The table
of these last tokens gives the encoding of every prefix, so a piece can be
extended, or changed in the middle, without encoding it from the start.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.columns import add_columns, without

# how texts are split into pieces that are encoded one by one; published with the rank files
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 40
CACHED_PIECES = 400_000
CACHED_PAIRS = 2_000_000
LONGEST_CACHED = 64


class Pieces(dict):
    """Ids of pieces, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= LONGEST_CACHED:
            self[piece] = ids
        return ids


class BytePairs:
    """A vocabulary of byte strings by rank, with what a worker has encoded so far."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.longest = max(map(len, ranks))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.edges: dict[int, tuple | None] = {}
        self.pairs: dict[int, bool] = {}
        self.split = self.pieces = None

    def merged(self, token: bytes) -> tuple[list, list] | None:
        """What stands at the left and right edge of a token while its bytes are merged, each with the rank that ends it.

        None if merging its bytes does not lead to the token.
        """
        parts = [token[i: i + 1] for i in range(len(token))]
        left, right = [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)))
            if rank == NEVER:
                return None
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (token, NEVER)], [*right, (token, NEVER)]

    def edge(self, rank: int) -> tuple[list, list] | None:
        if rank not in self.edges:
            self.edges[rank] = self.merged(self.tokens[rank])
        return self.edges[rank]

    def adjacent(self, first: int, second: int) -> bool:
        """Whether two tokens stay apart: at no time of the merging is the pair across their border next in turn.

        Never for a second token that merging does not lead to.
        """
        if self.edge(second) is None:
            return False
        before, after = self.edge(first)[1], self.edge(second)[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_ends and across <= b_ends and across != NEVER:  # of equal pairs the left one comes first
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def extend(self, last: list[int], data: bytes, until: int | None = None) -> None:
        """Appends to ``last`` the last token of each longer prefix of ``data``, up to ``until`` bytes."""
        rank_of, fits = self.ranks.get, self.pairs.get
        for end in range(len(last) + 1, (len(data) if until is None else until) + 1):
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                token = rank_of(data[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start - 1] << 32 | token
                    apart = fits(pair)
                    if apart is None:
                        apart = self.pairs[pair] = self.adjacent(last[start - 1], token)
                else:
                    apart = self.edge(token) is not None
                if apart:
                    last.append(token)
                    break

    def replace(self, last: list[int], data: bytes, start: int, end: int, new: bytes) -> tuple[list[int], bytes]:
        """Table and bytes after ``data[start:end]`` became ``new``; encodes on from there until the old table holds again."""
        changed = data[:start] + new + data[end:]
        table, shift = last[:start], len(new) - (end - start)
        while len(table) < len(changed):
            self.extend(table, changed, min(len(changed), len(table) + self.longest))
            at = len(table)
            if at - self.longest >= start + len(new) and table[-self.longest:] == last[at - self.longest - shift: at - shift]:
                table += last[at - shift:]
        return table, changed

    def ids(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix in a table."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return np.array([whole], "<u4").tobytes()
        table: list[int] = []
        self.extend(table, data)
        return np.array(self.ids(table), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit little-endian numbers."""
        if self.split is None:
            self.split = regex.compile(self.pattern).findall
        if self.pieces is None or len(self.pieces) > CACHED_PIECES:
            self.pieces = Pieces(self.encode_piece)
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` plus ``ids`` (binary: unsigned 32-bit little-endian numbers) and ``n_tokens``.

    Special tokens written in a text are ordinary text.  Null and empty texts
    have no ids.  Input columns named like an output are replaced.
    """
    pairs = docs.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    def encoded(column: pa.Array) -> list:
        ids = [pairs.value.encode(t.as_py() or "") for t in column]
        return [pa.array(ids, pa.binary()), np.fromiter(map(len, ids), np.int64, len(ids)) // 4]

    fields = [T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    return add_columns(without(docs, ["ids", "n_tokens"]), fields, [text], encoded)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` plus ``decoded``, the bytes that the ids stand for; null ids stand for none."""
    pairs = encoded.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    def decoded(column: pa.Array) -> list:
        return [pa.array([pairs.value.decode(x.as_py() or b"") for x in column], pa.binary())]

    return add_columns(without(encoded, ["decoded"]), [T.StructField("decoded", T.BinaryType())], [ids], decoded)


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document's BPE ids and of what they decode to, by the ranks in the folder TOKENIZER_DIR names."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, ranks).select("doc_id", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256"))
    return decode_ids(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
