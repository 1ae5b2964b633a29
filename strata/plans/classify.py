"""Product category from product name, learned from the labelled sales lines.

Two stages, both plain aggregations and joins:

1. A name seen with a category takes the category it carries most often
   (ties to the smaller category name).
2. Any other name is scored by multinomial naive Bayes over its lower-cased
   word tokens, with Laplace smoothing. Token-by-category counts come from one
   partial aggregate over the distinct (name, category) pairs weighted by
   their line counts; a name is scored only against categories sharing at
   least one token with it, and falls back to the most common category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.aggregates import pick_per_group
from strata.operators.joins import bounded_broadcast
from strata.session import materialize

UNKNOWN = "Unknown"


def name_tokens(name: Column) -> Column:
    words = F.split(F.lower(name), r"[^\p{L}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 1))


def fill_categories(silver: DataFrame, alpha: float = 1.0, unknown: str = UNKNOWN) -> DataFrame:
    """``product_name, predicted_category`` for every named product that has lines with an unknown category."""
    named = silver.where(F.col("product_name").isNotNull())
    # Lines per (product, category), the unknown category included: far smaller than the lines,
    # and computed once so the scalar statistics below never re-read the lines.
    all_pairs = materialize(named.groupBy("product_name", "product_category").agg(F.count(F.lit(1)).alias("n")))
    pairs = all_pairs.where(F.col("product_category") != unknown)
    targets = all_pairs.where(F.col("product_category") == unknown).select("product_name")

    majority = pick_per_group(pairs.withColumn("neg_n", -F.col("n")), ["product_name"],
                              ["neg_n", "product_category"], ["product_category"], newest=False)

    token_counts = (pairs.select("product_category", "n", F.explode(name_tokens(F.col("product_name"))).alias("t"))
                    .groupBy("t", "product_category").agg(F.sum("n").alias("tc")))
    class_totals = token_counts.groupBy("product_category").agg(F.sum("tc").alias("total"))
    priors = pairs.groupBy("product_category").agg(F.sum("n").alias("lines"))
    vocab = token_counts.select(F.count_distinct("t")).scalar()
    all_lines = priors.select(F.sum("lines")).scalar()
    fallback = priors.select(F.max(F.struct("lines", F.col("product_category")))).scalar().getField(
        "product_category")

    unseen = targets.join(majority.select("product_name"), "product_name", "left_anti")
    toks = unseen.select("product_name", name_tokens(F.col("product_name")).alias("tokens"))
    toks = toks.select("product_name", F.size("tokens").alias("n_tokens"), F.explode("tokens").alias("t"))
    # Token counts are per word and category: broadcast after a size check, so a common word
    # is never a hot shuffle key.
    matched = toks.join(bounded_broadcast(token_counts), "t")
    per_class = matched.groupBy("product_name", "n_tokens", "product_category").agg(
        F.sum(F.log(F.col("tc") + F.lit(alpha)) - F.log(F.lit(alpha))).alias("evidence"))
    stats = class_totals.join(priors, "product_category")
    scored = per_class.join(bounded_broadcast(stats), "product_category").select(
        "product_name", "product_category",
        (F.log(F.col("lines") / all_lines)
         + F.col("n_tokens") * (F.log(F.lit(alpha)) - F.log(F.col("total") + F.lit(alpha) * vocab))
         + F.col("evidence")).alias("score"))
    best = pick_per_group(scored.withColumn("neg", -F.col("score")), ["product_name"], ["neg", "product_category"],
                          ["product_category"], newest=False)
    predicted = unseen.join(best, "product_name", "left").select(
        "product_name", F.coalesce(F.col("product_category"), fallback).alias("predicted_category"))
    known = targets.join(majority, "product_name").select(
        "product_name", F.col("product_category").alias("predicted_category"))
    return known.unionByName(predicted)
