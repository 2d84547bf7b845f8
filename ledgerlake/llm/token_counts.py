"""Token counts of whole texts for a word-wise tokenizer, from the token counts of their words.

For a tokenizer that drops white space and never joins words, a text has as
many tokens as its white-space-separated words have.  The counts of frequent
words, taken from a sample, are sent to every worker.  Other words are encoded
in the worker that meets them and kept in its cache, so words never travel.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerlake.llm.columns import add_columns, without

WORDS = re.compile(r"[^ \t\n\r]+")
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64
ROWS = 256


class WordLengths:
    """Tokens in each word: a fixed table of frequent words, and a cache of others that is emptied when full."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.definition, self.frequent = definition, frequent
        self.tokenizer, self.known = None, None

    def encoded(self, words: list[str]) -> list[int]:
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        return [len(e) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, texts: list[str | None]) -> list[int]:
        if self.known is None or len(self.known) > CACHED_WORDS + len(self.frequent):
            self.known = dict(self.frequent)
        split = [WORDS.findall(t) if t else [] for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        lengths = dict(zip(new, self.encoded(new), strict=True)) if new else {}
        long = {w: n for w, n in lengths.items() if len(w) > LONGEST_CACHED}
        self.known |= lengths
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for w in long:
            del self.known[w]
        return counts


def frequent_words(docs: DataFrame, text: str, words: int, sample: int) -> list[str]:
    """The most frequent words of about ``sample`` texts, which only decides what is looked up fastest."""
    share = min(1.0, sample / max(1, docs.count()))
    found = docs.sample(share, seed=1).select(F.explode(F.split(text, "[ \t\n\r]+")).alias("word"))
    counted = found.where(F.length("word").between(1, LONGEST_CACHED)).groupBy("word").count()
    return [r.word for r in counted.orderBy(F.desc("count"), "word").limit(words).collect()]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 2048,
                 frequent: int = 50_000, sample: int = 2_000) -> DataFrame:
    """``docs`` plus ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Special tokens written in a text count as the tokenizer reads them; none
    are added and nothing is cut.  Null and empty texts have zero tokens.
    Input columns named like an output are replaced.  ``frequent`` and
    ``sample`` bound the table sent to the workers and the texts it is taken from.
    """
    docs = without(docs, ["n_bytes", "n_tokens", "over_limit"])
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    words = frequent_words(docs, text, frequent, sample)
    table = dict(zip(words, WordLengths(definition, {}).encoded(words), strict=True))
    lengths = docs.sparkSession.sparkContext.broadcast(WordLengths(definition, table))

    def counted(column: pa.Array) -> list:
        parts = [lengths.value.count(column.slice(i, ROWS).to_pylist()) for i in range(0, len(column), ROWS)]
        return [np.fromiter(chain.from_iterable(parts), np.int64, len(column))]

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    return add_columns(sized, [T.StructField("n_tokens", T.LongType())], [text], counted).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, by the word-wise tokenizer in the folder TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
