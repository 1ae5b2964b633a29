"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import decode_tokens, encode_texts
from strata.llm.decontaminate import find_benchmark_passages
from strata.llm.infill import fill_in_middle, restore_texts
from strata.llm.near_text import near_duplicates
from strata.llm.near_vectors import near_vectors
from strata.llm.phrases import mine_phrases
from strata.llm.quality import score_quality
from strata.llm.repeats import remove_repeated_lines
from strata.llm.secrets import scan_secrets
from strata.llm.shards import balanced_shards
from strata.llm.toxicity import score_toxicity
from strata.llm.urls import judge_urls
from strata.llm.warc import new_archive_folder, read_records, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings, at a cosine of 0.9."""
    return near_vectors(table(spark, folder, "embeddings"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents, with a hash of the spans that the fixed patterns found."""
    found = scan_secrets(table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_bare", "n_owned")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with hashes of their ids and of the text decoded from these."""
    decoded = decode_tokens(encode_texts(table(spark, folder, "documents")))
    return decoded.select("doc_id", F.expr("length(token_ids) div 4").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, copies together. Another shard count needs a new run."""
    return balanced_shards(table(spark, folder, "documents"), 24).withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents that lie in passages of the benchmark, and the items these are from."""
    found = find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents that share 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, similar=(85, 100))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that an earlier one has, and the offsets of what was cut."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by rules for its url or by its host's reputation."""
    return judge_urls(table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, with hashes of these and of the texts restored from them."""
    examples = restore_texts(fill_in_middle(table(spark, folder, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("restored", 256).alias("restored_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives of all pages hold for each page, read back from their files."""
    archives = new_archive_folder(spark)
    records = read_records(write_archives(table(spark, folder, "pages"), archives), archives)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(table(spark, folder, "documents"))
