"""From raw documents to token ids: drop what a training set should not hold, mask secrets, and encode the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import decode_tokens, encode_texts
from strata.llm.decontaminate import find_benchmark_passages
from strata.llm.near_text import near_duplicates
from strata.llm.secrets import mask_secrets
from strata.llm.staging import staged
from strata.llm.toxicity import score_toxicity
from strata.operators.joins import bounded_broadcast


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``rejected``. Rows with a null ``doc_id`` stay."""
    return docs.join(bounded_broadcast(staged(rejected.select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return without(docs, score_toxicity(docs, table(spark, folder, "labels")).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without(docs, find_benchmark_passages(docs, table(spark, folder, "benchmark")).where("n_hit > 0"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials; ``n_chars`` is the length of the text that results."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids, text``: packed token ids and the text that they decode to."""
    # Written in between, so that a core never runs both steps' Python processes at once.
    return decode_tokens(staged(encode_texts(docs))).select("doc_id", F.expr("length(token_ids) div 4").alias("n_tokens"), "token_ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
