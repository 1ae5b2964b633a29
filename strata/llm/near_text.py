"""Near-duplicate texts by MinHash with b-bit signatures.

Every text becomes the set of its word shingles. The minima of the set under many hash functions are
cut into bands: texts that agree on a whole band are candidates. Of each minimum only the low bits are
kept, packed into a short signature; equal bits, corrected for chance, estimate the similarity of a
candidate pair, and the full sets confirm what the estimate leaves.

Texts with equal sets are one from the start. Candidates that share bands, directly or through others,
form a family, and a family is compared in blocks of bounded size, so a large one spreads over tasks
and no pair of texts is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import MIX, SequenceHasher
from strata.llm.staging import staged
from strata.llm.workers import releasing
from strata.operators.graph import smallest_reachable
from strata.operators.joins import bounded_broadcast

BANDS, ROWS = 36, 7  # a pair of similarity 0.8 shares no band once in 5,000 times, one of 0.85 once in a million
LOW_BITS = 2
# How far below the threshold an estimate may lie before the pair is dropped: five standard deviations.
MARGIN = 0.15
BLOCK_SHINGLES, BLOCK_TEXTS = 500_000, 1_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FLIP = _RANDOM.integers(0, 2**32, BANDS * ROWS, np.uint32)
_TIMES = _RANDOM.integers(0, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
_BAND = _RANDOM.integers(0, 2**64, (BANDS, ROWS + 1), np.uint64) | np.uint64(1)


def shingles(hasher: SequenceHasher, text: str) -> np.ndarray:
    """The sorted distinct hashes of the text's shingles; fewer words than a shingle make one."""
    hashes = hasher(text.encode("utf-8", "replace").lower().split())  # of bytes: A-Z and ASCII white space only
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        part = short[None, start:start + 2048] ^ _FLIP[:, None]
        part *= _TIMES[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = (least.reshape(-1, BANDS, ROWS).astype(np.uint64) * _BAND[:, :ROWS]).sum(axis=2) + _BAND[:, ROWS]
    keys = (keys ^ keys >> np.uint64(31)) * MIX
    return (keys ^ keys >> np.uint64(32)).view(np.int64)


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """One signature a row: the low bits of all minima, as bytes."""
    bits = np.stack([least >> np.uint32(i) & np.uint32(1) for i in range(LOW_BITS)])
    return np.concatenate([np.packbits(b.astype(np.uint8), axis=1) for b in bits], axis=1)


def estimate(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to each of the others, corrected for low bits that agree by chance."""
    differ = np.bitwise_or.reduce((signature ^ others).reshape(len(others), LOW_BITS, -1), axis=1)
    equal = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / (BANDS * ROWS)
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def text_signatures(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``id, n_shingles, set_sum, set_mix, bands, signature`` per text; the two numbers name the set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SequenceHasher(shingle_words)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sizes, sums, mixes, least = [], [], [], []
                for t in part.column(1):
                    hashes = shingles(hasher, t.as_py())
                    sizes.append(len(hashes))
                    sums.append(hashes.sum(dtype=np.uint64))
                    mixes.append((hashes * (hashes >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64))
                    least.append(minima(hashes))
                least = np.array(least)
                keys = pa.array(band_keys(least).ravel())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums).view(np.int64)),
                    pa.array(np.array(mixes).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(least) + 1) * BANDS, pa.int32()), keys),
                    pa.array([s.tobytes() for s in pack_low_bits(least)], pa.binary())],
                    ["id", "n_shingles", "set_sum", "set_mix", "bands", "signature"])

    source = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(releasing(sign), "id long, n_shingles long, set_sum long, set_mix long, bands array<long>, signature binary")


def families(signatures: DataFrame) -> DataFrame:
    """``id, component`` for texts that share a band with another, directly or through others."""
    bands = signatures.select("id", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    return smallest_reachable(bands.join(heads.select("band", "head"), "band").where("id != head").select("id", "head"))


def linked_in_block(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray,
                    similar: tuple[int, int]) -> list[int]:
    """A head for each text: links of the required similarity connect it to that text within the block.

    Texts of one side meet those of the other; where there is one side, all meet.
    """
    above, sizes, two = list(range(len(ids))), np.array([len(s) for s in sets]), len(set(sides.tolist())) > 1
    share, whole = similar

    def head(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    for i in range(1, len(ids)):
        close = estimate(signatures[i], signatures[:i]) >= share / whole - MARGIN
        close &= whole * np.minimum(sizes[:i], sizes[i]) >= share * np.maximum(sizes[:i], sizes[i])
        if two:
            close &= sides[:i] != sides[i]
        for j in np.flatnonzero(close).tolist():
            a, b = head(i), head(j)
            if a != b:
                both = np.concatenate([sets[i], sets[j]])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                if whole * common >= share * (len(both) - common):
                    above[max(a, b)] = min(a, b)
    return [head(i) for i in range(len(ids))]


def confirmed_links(docs: DataFrame, signatures: DataFrame, family: DataFrame, key: str, text: str, shingle_words: int,
                    similar: tuple[int, int]) -> DataFrame:
    """``id, head``: links between texts of a family that its full sets confirm, enough to connect all that are linked."""
    sizes = signatures.select("id", "n_shingles", "signature").join(family, "id")
    blocks = sizes.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    placed = sizes.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # Each block meets itself and every other block of its family once.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "component", "signature", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    # Small families share a task; a pair of blocks of a large one has its own.
    task = F.when(F.col("low") + F.col("high") == 0, F.pmod(F.xxhash64("component"), F.lit(1 + total // BLOCK_SHINGLES)))
    placed = placed.withColumn("task", F.coalesce(task, F.xxhash64("component", "low", "high")))
    source = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Only texts that belong to a family travel.
    members = source.join(bounded_broadcast(family.select("id")), "id", "left_semi").join(staged(placed), "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        hasher, out = SequenceHasher(shingle_words), []
        for _, block in rows.groupby(["component", "low", "high"], sort=False):
            ids = block["id"].to_numpy()
            signs = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(len(ids), -1)
            heads = linked_in_block(ids, block["own"].to_numpy(), [shingles(hasher, t) for t in block["text"]], signs, similar)
            out.append(pd.DataFrame({"id": ids, "head": ids[heads]}))
        found = pd.concat(out)
        return found[found["id"] != found["head"]]

    return members.groupBy("task").applyInPandas(compare, "id long, head long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    similar: tuple[int, int] = (80, 100)) -> DataFrame:
    """``key, n_shingles, component_id, kept`` per text.

    Words are runs of characters other than white space, with A-Z in lower case. Two texts are linked if
    their shingle sets have at least ``similar[0] / similar[1]`` of their union in common. ``component_id``
    is the smallest key that links reach; the text with that key is the one kept. Null and empty texts have
    no shingles and are linked with nothing. Rows with a null key are left out; keys are whole numbers and
    unique. Other columns of ``docs`` are ignored.
    """
    docs = docs.where(F.col(key).isNotNull())
    signatures = staged(text_signatures(docs, key, text, shingle_words))
    same = signatures.where("n_shingles > 0").groupBy("set_sum", "set_mix").agg(
        F.min("id").alias("leader"), F.max("id").alias("last"))
    same = staged(same)
    leaders = signatures.join(same.select(F.col("leader").alias("id")), "id", "left_semi")
    links = confirmed_links(docs, leaders, families(leaders), key, text, shingle_words, similar)
    classes = smallest_reachable(links).select(F.col("id").alias("leader"), "component")
    component = F.coalesce("component", "leader", "id")
    return (signatures.join(same.where("leader < last").drop("last"), ["set_sum", "set_mix"], "left")
            .withColumn("leader", F.coalesce("leader", "id")).join(classes, "leader", "left")
            .select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")))
