"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own, and the two nearest codes name a cell of the product
grid. A query visits cells from the nearest on, in the order of the sum of both halves' distances, until
that sum exceeds the nearest one by a slack. The slack is measured: vectors at exactly the wanted cosine
from sampled ones must lie in visited cells at the target recall; closer ones do so more often, and either vector
of a pair may find the other. Visited vectors are verified in double precision. Each length of vector has a grid of its own.

A cell's members and visitors meet in blocks of bounded size, so a crowded cell spreads over tasks. Blocks
return counts and one head for each connected vector, never pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.operators.graph import smallest_reachable

SAMPLE_VECTORS = 20_000  # the codebooks and the slack are fitted on so many vectors at most
CELL_VECTORS, MAX_CODES = 500, 256
MEMBER_BLOCK, VISITOR_BLOCK = 2_000, 4_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, codes: int, random: np.random.Generator) -> np.ndarray:
    """Centres by Lloyd's algorithm; a centre that loses all points keeps its place."""
    centres = points[random.choice(len(points), codes, replace=False)]
    for _ in range(12):
        nearest = distances(points, centres).argmin(axis=1)
        for code in np.unique(nearest):
            centres[code] = points[nearest == code].mean(axis=0)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1), 0)


@dataclass
class Grid:
    first: np.ndarray
    second: np.ndarray
    slack: float = 0.0

    def halves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return distances(units[:, :cut], self.first), distances(units[:, cut:], self.second)


def fit_grid(units: np.ndarray, codes: int, cosine: float, recall: float) -> Grid:
    random = np.random.default_rng(5)
    cut, codes = (units.shape[1] + 1) // 2, min(codes, len(units))
    grid = Grid(fit_codebook(units[:, :cut].copy(), codes, random), fit_codebook(units[:, cut:].copy(), codes, random))
    away = random.normal(size=units.shape)
    away -= (away * units).sum(axis=1, keepdims=True) * units
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    seen, near = grid.halves(units), grid.halves(cosine * units + np.sqrt(1 - cosine**2) * away)
    rows = np.arange(len(units))
    excess = sum(s[rows, n.argmin(axis=1)] - s.min(axis=1) for s, n in zip(seen, near))
    grid.slack = float(np.quantile(excess, recall)) + 1e-9
    return grid


def visit(first: np.ndarray, second: np.ndarray, slack: float) -> list[int]:
    """Cells in ascending sum of both distances, up to ``slack`` above the least (multi-sequence traversal)."""
    rows, columns = first.argsort(), second.argsort()
    a, b, width = first[rows].tolist(), second[columns].tolist(), len(second)
    limit, queue, cells = a[0] + b[0] + slack, [(a[0] + b[0], 0, 0)], []
    while queue and queue[0][0] <= limit:
        _, i, j = heapq.heappop(queue)
        cells.append(int(rows[i]) * width + int(columns[j]))
        if j + 1 < len(b):
            heapq.heappush(queue, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(queue, (a[i + 1] + b[0], i + 1, 0))
    return cells


def heads_of(near: np.ndarray, visitors: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links within the block reach, for each visitor and each member."""
    none = np.iinfo(np.int64).max
    left, right = visitors.copy(), members.copy()
    while True:
        lower = np.minimum(left, np.where(near, right, none).min(axis=1, initial=none))
        other = np.minimum(right, np.where(near, lower[:, None], none).min(axis=0, initial=none))
        if (lower == left).all() and (other == right).all():
            return left, right
        left, right = lower, other


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def placed_vectors(leaders: DataFrame, size: int, total: int, cosine: float, recall: float) -> DataFrame:
    """``id, vector, copies, cells`` for the vectors of one length; the first cell is a vector's own, and it visits them all."""
    sample = leaders.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toPandas()["vector"]
    codes = int(min(MAX_CODES, max(2, np.sqrt(total / CELL_VECTORS))))
    grid = fit_grid(unit_rows(np.stack(sample)), codes, cosine, recall) if size > 1 else Grid(np.zeros((1, 1)), np.zeros((1, 0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch.column(1).flatten().to_numpy().reshape(-1, size))
            cells = pa.array([visit(a, b, grid.slack) for a, b in zip(*grid.halves(units))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], ["id", "vector", "copies", "cells"])

    kind = leaders.schema["vector"].dataType.simpleString()
    return leaders.select("id", "vector", "copies").mapInArrow(place, f"id long, vector {kind}, copies long, cells array<int>")


def compare(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """``id, links, head`` of the vectors that link within a block of a cell's visitors and members.

    A pair in different cells counts for both vectors at once, unless the member visits the other's cell as well: then each
    counts the other where it visits.
    """
    inside = block["copies"].to_numpy() < 0
    copies, units, ids = np.abs(block["copies"].to_numpy()), unit_rows(np.stack(block["vector"])), block["id"].to_numpy()
    near = units[~inside] @ units[inside].T >= cosine
    links = np.zeros(len(ids), np.int64)
    links[~inside] = near @ copies[inside]
    homes, cells = block["home"].to_numpy()[~inside], block["cells"][inside].tolist()
    for column in np.flatnonzero(near.any(axis=0)):
        only_here = near[:, column] & ~np.isin(homes, cells[column])
        links[np.flatnonzero(inside)[column]] = copies[~inside][only_here].sum()
    rows = near.sum(axis=1) > (ids[~inside][:, None] == ids[inside]).any(axis=1)  # linked with more than itself
    columns = near[rows].any(axis=0)
    left, right = heads_of(near[rows][:, columns], ids[~inside][rows], ids[inside][columns])
    heads = ids.copy()
    heads[np.flatnonzero(~inside)[rows]], heads[np.flatnonzero(inside)[columns]] = left, right
    return pd.DataFrame({"id": ids, "links": links, "head": heads})[(links > 0) | (heads != ids)]


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                 recall: float = 0.98) -> DataFrame:
    """``key, n_links, component_id, kept`` per vector.

    ``n_links`` counts the other vectors at a cosine of at least ``cosine``, ``component_id`` is the smallest
    key that links reach, and the vector with that key is the one kept. ``recall`` is the share of pairs at exactly that
    cosine that one of their vectors finds; the other may find it too. Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, and vectors of different lengths don't link with each other.
    Keys are unique whole numbers; rows with a null key are left out. Other columns are ignored.
    """
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable("vector"), F.col("vector")))
    # Equal vectors are one in the search; two hashes name them.
    rows = rows.withColumns({"one": F.when(F.col("vector").isNotNull(), F.xxhash64("vector")),
                             "two": F.xxhash64(F.lit(1), "vector")})
    same = rows.where("one is not null").groupBy("one", "two").agg(F.min("id").alias("leader"), F.count("*").alias("copies"))
    leaders = staged(rows.join(same.select(F.col("leader").alias("id"), "copies"), "id"))
    sizes = leaders.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()  # one row per length
    names = rows.select("id", "one", "two").join(same, ["one", "two"], "left")
    if not sizes:
        return names.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                            F.lit(True).alias("kept"))
    placed = [placed_vectors(leaders.where(F.size("vector") == size), size, total, cosine, recall).withColumn("size", F.lit(size))
              for size, total in sizes]
    placed = staged(reduce(DataFrame.union, placed)).withColumn("home", F.element_at("cells", 1))
    members = placed.withColumn("cell", F.col("home"))
    visitors = placed.withColumn("cell", F.explode("cells"))
    cell = ["size", "cell"]
    blocks = members.groupBy(cell).agg(F.ceil(F.count("*") / MEMBER_BLOCK).cast("int").alias("m")).join(
        visitors.groupBy(cell).agg(F.ceil(F.count("*") / VISITOR_BLOCK).cast("int").alias("v")), cell)
    m, v = F.pmod(F.xxhash64("id"), "m").cast("int"), F.pmod(F.xxhash64(F.lit(1), "id"), "v").cast("int")
    # Members have their copies with a minus sign, and visit lists to tell which pairs are found from both sides.
    members = members.join(blocks, cell).select(
        "id", "vector", (-F.col("copies")).alias("copies"), "home", "cells", *cell, m.alias("m"), F.explode(F.sequence(F.lit(0), F.col("v") - 1)).alias("v"))
    visitors = visitors.join(blocks, cell).select(
        "id", "vector", "copies", "home", F.lit(None).cast("array<int>").alias("cells"), *cell, F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("m"), v.alias("v"))
    found = staged(members.unionByName(visitors).groupBy(*cell, "m", "v").applyInPandas(
        lambda block: compare(block, cosine), "id long, links long, head long"))
    links = found.groupBy(F.col("id").alias("leader")).agg(F.sum("links").alias("links"))
    classes = smallest_reachable(found.select("id", "head")).select(F.col("id").alias("leader"), "component")
    component = F.coalesce("component", "leader", "id")
    # A vector meets itself and its own copies; only the others count.
    n_links = F.coalesce(F.greatest("links", "copies") - 1, F.lit(0)).cast("long")
    return names.join(links.join(classes, "leader", "left"), "leader", "left").select(
        F.col("id").alias(key), n_links.alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
