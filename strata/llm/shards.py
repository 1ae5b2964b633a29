"""Equal shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. They start spread evenly; in each round those of a group ask to move to
the shard where most of their group is, and as many may go as the shard has room for or sends back in
exchange. A group larger than a shard fills one after another. Documents without links then take the
places left, so that the row counts of any two shards differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

NUMBERED_TOGETHER = 50_000  # rows that one sort numbers


def numbered(rows: DataFrame, groups: list[str], total: int, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in parts that are sorted apart."""
    part = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 + total // NUMBERED_TOGETHER))
    rows = rows.withColumn("part", part)
    counts = rows.groupBy(*groups, "part").count()
    before = F.sum("count").over(Window.partitionBy(*groups).orderBy("part")) - F.col("count")
    within = Window.partitionBy(*groups, "part").orderBy(F.xxhash64(F.lit(4), "id"), "id")
    return (rows.join(counts.select(*groups, "part", before.alias("before")), [*groups, "part"])
            .withColumn(name, F.col("before") + F.row_number().over(within) - 1).drop("part", "before"))


def moves_allowed(wishes: DataFrame, room: DataFrame) -> DataFrame:
    """``shard, target, allowed`` from ``shard, target, wish``: exchanges, and then what there is room for."""
    back = wishes.select(F.col("target").alias("shard"), F.col("shard").alias("target"), F.col("wish").alias("back"))
    swapped = wishes.join(back, ["shard", "target"], "left").withColumn("swap", F.least("wish", F.coalesce("back", F.lit(0))))
    rest = F.col("wish") - F.col("swap")
    earlier = F.sum(rest).over(Window.partitionBy("target").orderBy("shard")) - rest
    extra = F.greatest(F.lit(0), F.least(rest, F.col("room") - earlier))
    return swapped.join(room.withColumnRenamed("shard", "target"), "target").select(
        "shard", "target", (F.col("swap") + extra).alias("allowed"))


def propagate(linked: DataFrame, quotas: DataFrame, total: int) -> DataFrame:
    """Move ``id, one, two, shard`` rows towards the shards of their groups until no move is allowed.

    Moves go from fewer documents of a group to more, so that they come to an end.
    """
    while True:
        # Tables of shards, or of pairs of them, are small whatever the input: one task each, without further shuffles.
        taken = linked.groupBy("shard").agg(F.count("*").alias("taken")).coalesce(1)
        room = quotas.join(taken, "shard", "left").select("shard", (F.col("quota") - F.coalesce("taken", F.lit(0))).alias("room"))
        votes = linked.groupBy("one", "two", "shard").agg(F.count("*").alias("votes"))
        # Most votes win among shards with room; on a tie the group's own order of shards decides.
        rank = F.struct("votes", F.xxhash64("one", "shard").alias("tie"), "shard")
        open_rank = F.struct((F.col("room") > 0).alias("open"), rank.alias("rank"))
        best = votes.join(F.broadcast(room), "shard").groupBy("one", "two").agg(F.max(open_rank)["rank"].alias("best"))
        wanted = votes.join(best, ["one", "two"]).where(rank < F.col("best")).select(
            "one", "two", "shard", F.col("best.shard").alias("target"), "votes")
        wishes = wanted.groupBy("shard", "target").agg(F.sum("votes").alias("wish")).coalesce(1)
        allowed = staged(moves_allowed(wishes, room).where("allowed > 0"))
        if allowed.isEmpty():
            return linked
        asking = linked.join(wanted.drop("votes"), ["one", "two", "shard"]).join(F.broadcast(allowed), ["shard", "target"])
        moved = numbered(asking, ["shard", "target"], total, "turn").where("turn < allowed").select("id", "target")
        linked = staged(linked.join(moved, "id", "left").select(
            "id", "one", "two", F.coalesce("target", "shard").alias("shard")))


def balanced_shards(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, size, text_crc32, law, shard, slot`` per document.

    ``size`` is the text's UTF-8 bytes and 8 more, ``slot`` numbers a shard's documents from 0. The law is
    ``rows``: row counts differ by one at most. A null text counts as empty. Keys are unique; rows with a null key are left out. Other
    columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = staged(docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("one"), F.xxhash64(F.lit(1), content).alias("two")))
    total = rows.count()
    groups = rows.groupBy("one", "two").count().where("count > 1").select("one", "two")
    spark = docs.sparkSession
    quotas = spark.range(shards).coalesce(1).select(F.col("id").cast("int").alias("shard"), (
        F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("quota"))
    linked = numbered(rows.select("id", "one", "two").join(groups, ["one", "two"], "left_semi"), [], total, "number")
    linked = staged(linked.select("id", "one", "two", (F.col("number") % shards).cast("int").alias("shard")))
    linked = propagate(linked, quotas, total)
    taken = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    ends, end = [], 0
    for shard in range(shards):
        end += total // shards + (shard < total % shards) - taken.get(shard, 0)
        ends.append(end)
    single = numbered(rows.select("id").join(linked.select("id"), "id", "left_anti"), [], total, "number")
    placed = F.size(F.filter(F.array(*map(F.lit, ends)), lambda x: x <= F.col("number")))
    shard = linked.select("id", "shard").unionByName(single.select("id", placed.alias("shard")))
    return numbered(rows.join(shard, "id"), ["shard"], total, "slot").select(
        F.col("id").alias(key), "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"))
