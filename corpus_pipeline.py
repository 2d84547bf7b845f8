"""A training corpus from raw documents, in stages that each read what the one before has written.

Poor texts go, one document of each group of near-duplicates stays, repeated
passages are cut, documents that hold benchmark passages go, and what is left is
encoded.  Every stage takes the session, the documents and the folder of landed
tables, and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from ledgerlake.llm.decontamination import find_benchmark_passages
from ledgerlake.llm.quality import fit_quality, held_out, score_quality
from ledgerlake.llm.repeated_words import remove_repeated_passages
from ledgerlake.llm.simhash import near_duplicates
from ledgerlake.operators.materialize import store_columns
from ledgerlake.session import shared_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_QUALITY = 0.3


def as_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*[c for c in COLUMNS if c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least 0.3, learned from the landed labels outside the held-out fold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return as_documents(score_quality(docs, fit_quality(docs, labels)).where(F.col("score") >= LEAST_QUALITY))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Ids can be missing or repeated, so rows are told apart by a number of their
    own, which is stored with them: a second reading could number them anew.
    """
    numbered = store_columns(docs.withColumn("_row", F.monotonically_increasing_id()))
    classes = near_duplicates(numbered.select("doc_id", "text", "_row"), id_column="_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "_row"))
    kept = classes.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return as_documents(numbered.join(kept, "_row", "left_semi"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without passages of 35 words or more that occur more than once; ``n_chars`` follows the text."""
    return as_documents(remove_repeated_passages(as_documents(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the landed benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return as_documents(found.where(F.size("leaks") == 0))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Ids of every text, and whether they decode to it."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "n_tokens", "ids", same.alias("decodes"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the landed documents; each result is a Parquet table in a new folder below the shared one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    home = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{home}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
