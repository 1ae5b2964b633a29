"""Benchmark passages in training texts, by winnowed fingerprints.

Words are hashed in runs of seven, and of each four runs in a row the least hash is kept, on both sides. Any ten words that a
text shares with a benchmark item then share a kept hash. Texts with such a hash are candidates, and their windows of ten
words are compared in full, which extends a hit to every word that a shared passage covers.

Items of fewer than ten words are one window each; texts are searched for those at every position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.operators.joins import bounded_broadcast

WINDOW_WORDS, RUN_WORDS = 10, 7
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def run_hashes(words: str, length: int) -> dict[str, Column]:
    """Steps (column name to expression) that end in ``run_<length>``: a hash of so many words from each position on.

    Hashes of longer runs come from two shorter ones that may overlap, so that few passes are needed.
    """
    steps, reach = {"run_1": F.transform(words, lambda w: F.xxhash64(w))}, 1
    while reach < length:
        longer = min(2 * reach, length)
        run = F.col(f"run_{reach}")
        steps[f"run_{longer}"] = F.zip_with(run, shifted(run, longer - reach), lambda a, b: F.xxhash64(a, b))
        reach = longer
    return steps


def with_fingerprints(rows: DataFrame, short: list[int]) -> DataFrame:
    """Add ``marks``: winnowed hashes of ``words``, and hashes of all runs as long as a short item.

    Hashes of runs that reach past the end may come along; they only make a text a candidate.
    """
    for name, step in run_hashes("words", RUN_WORDS).items():
        rows = rows.withColumn(name, step)
    least, reach, gap = F.col(f"run_{RUN_WORDS}"), 1, WINDOW_WORDS - RUN_WORDS + 1
    while reach < gap:
        wider = min(2 * reach, gap)
        rows = rows.withColumn(f"least_{wider}", F.zip_with(least, shifted(least, wider - reach), lambda a, b: F.least(a, b)))
        least, reach = F.col(f"least_{wider}"), wider
    marks = [F.slice(least, 1, F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(0)))]
    for length in short:
        for name, step in run_hashes("words", length).items():
            rows = rows.withColumn(name, step)
        marks.append(F.slice(F.col(f"run_{length}"), 1, F.greatest(F.size("words") - length + 1, F.lit(0))))
    return rows.withColumn("marks", F.array_distinct(F.concat(*marks)))


def windows(rows: DataFrame, lengths: Column) -> DataFrame:
    """``id, start, length, words``: the text of every window of each of the ``lengths``."""
    spans = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(i.alias("start"), n.alias("length"), F.array_join(F.slice("words", i, n), " ").alias("window")))))
    return rows.select("id", F.explode(spans).alias("w")).select("id", "w.*")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, n_words, n_hit, items`` per document.

    ``n_hit`` counts words inside windows that also occur in a benchmark item, ``items`` lists the keys of those items as
    sorted strings. Null and empty texts have no words. An item with a null key still hits words, but isn't listed. Document keys
    are unique; rows with a null key are left out. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_key).cast("string").alias("item"), words_of(F.coalesce(F.col(item_text), F.lit(""))).alias("words"))
    items = staged(items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS))))
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # ten values at most
    short = [n for n in lengths if n < WINDOW_WORDS]
    marks = with_fingerprints(items.where(F.col("length") == WINDOW_WORDS), []).select(F.explode("marks").alias("mark"))
    for n in short:
        marks = marks.unionByName(with_fingerprints(items.where(F.col("length") == n), [n]).select(F.explode("marks").alias("mark")))
    marks = staged(marks.distinct())
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = with_fingerprints(source.select("id", words_of(F.col("text")).alias("words")), short).select(
        "id", F.size("words").cast("long").alias("n_words"), F.explode_outer("marks").alias("mark"))
    sizes = staged(marked.join(marks.withColumn("found", F.lit(True)), "mark", "left").groupBy("id", "n_words").agg(
        F.coalesce(F.max("found"), F.lit(False)).alias("found")))
    candidates = source.join(bounded_broadcast(sizes.where("found").select("id")), "id")
    known = windows(items.select(F.col("item").alias("id"), "words", "length"), F.array("length")).groupBy("window", "length").agg(
        F.collect_set("id").alias("items"))
    every = F.array(*map(F.lit, lengths or [WINDOW_WORDS]))
    hits = staged(windows(candidates.select("id", words_of(F.col("text")).alias("words")), every).join(
        staged(known), ["window", "length"]).select("id", "start", (F.col("start") + F.col("length")).alias("end"), "items"))
    before = F.max("end").over(Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("before", F.lit(0))))
    covered = hits.select("id", "start", "end", before.alias("before")).groupBy("id").agg(F.sum(fresh).alias("n_hit"))
    listed = hits.select("id", F.explode("items").alias("item")).distinct().groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return sizes.select("id", "n_words").join(covered, "id", "left").join(listed, "id", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
