"""Removal of lines and passages that repeat across a corpus.

Every line of at least a few words is normalised and hashed, and so is every window of many words, wherever in
a text it begins; the earliest occurrence of a hash, by document key and position, stays, and all others are cut from
their texts. The offsets of what was cut refer to the original text.

Most windows occur once. To hash only those that may repeat, each is first known by its anchor, the least hash of the
half as long word sequences in it. Equal windows have equal anchors, and neighbours mostly share theirs, so there are few to count.
Where all neighbours that share one repeat together, they are cut as one stretch. Their windows are only compared one by one
if another text has part of the stretch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import MIX, SequenceHasher
from strata.llm.staging import staged

WINDOWS_TOGETHER = 50_000  # rows of windows that are handed over at once


def hashed_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``id, start, end, digest`` for each line of at least ``min_words`` words; offsets in characters."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, ends, digests = [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                start = 0
                for line in text.as_py().split("\n"):
                    words = line.lower().split()
                    if len(words) >= min_words:
                        ids.append(key)
                        starts.append(start)
                        ends.append(start + len(line))
                        digests.append(hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest())
                    start += len(line) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                pa.array(digests, pa.binary())], ["id", "start", "end", "digest"])

    return docs.mapInArrow(split, "id long, start int, end int, digest binary")


def least_places(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the first least value in each run of ``size`` values."""
    best, reach = np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        left, right = best[:-step], best[step:]
        best, reach = np.where(values[right] < values[left], right, left), reach + step
    return best


def window_anchors(docs: DataFrame, size: int) -> DataFrame:
    """``id, first, windows, anchor, stretch``: runs of neighbouring windows of ``size`` words that share an anchor.

    ``stretch`` is a hash of all words of the run: its first and its last window overlap and so hold them all.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (size + 1) // 2
        hasher, whole = SequenceHasher(half), SequenceHasher(size)
        for batch in batches:
            ids, firsts, counts, anchors, stretches = [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = [w.encode("utf-8", "replace") for w in text.as_py().lower().split()]
                if len(words) < size:
                    continue
                hashes, windows = hasher(words), whole(words)
                places = least_places(hashes, size - half + 1)
                first = np.append(0, np.flatnonzero(np.diff(places)) + 1)
                ids.append(np.full(len(first), key, np.int64))
                firsts.append(first.astype(np.int32))
                after = np.append(first[1:], len(places))
                counts.append((after - first).astype(np.int32))
                stretches.append(((windows[first] * MIX ^ windows[after - 1]) + (after - first).astype(np.uint64)).view(np.int64))
                anchors.append(hashes[places[first]].view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (ids, firsts, counts, anchors, stretches)],
                                                 ["id", "first", "windows", "anchor", "stretch"])

    return docs.mapInArrow(find, "id long, first int, windows int, anchor long, stretch long")


def hashed_windows(docs: DataFrame, size: int) -> DataFrame:
    """``id, start, end, digest`` for the windows in ``runs`` of ``id, text, runs`` rows; offsets in characters.

    A run that repeats as a whole gives one row without a digest.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []

        def taken() -> pa.RecordBatch:
            types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, ["id", "start", "end", "digest"])

        for batch in batches:
            for key, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text = text.as_py()
                raw = " ".join(text.lower().split()).encode("utf-8", "replace")
                gaps = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
                begins, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(raw)]
                places = [m.span() for m in re.finditer(r"\S+", text)]
                for run in runs.as_py():
                    if run["whole"]:
                        rows.append((key, places[run["first"]][0], places[run["first"] + run["windows"] + size - 2][1], None))
                        continue
                    for i in range(run["first"], run["first"] + run["windows"]):
                        last = i + size - 1
                        digest = hashlib.blake2b(raw[begins[i]:ends[last]], digest_size=16, person=b"window").digest()
                        rows.append((key, places[i][0], places[last][1], digest))
                    if len(rows) >= WINDOWS_TOGETHER:
                        yield taken()
        if rows:
            yield taken()

    return docs.select("id", "text", "runs").mapInArrow(split, "id long, start int, end int, digest binary")


def repeatable_windows(docs: DataFrame, size: int) -> DataFrame:
    """``id, start, end, digest`` for windows of ``size`` words whose anchor occurs more than once.

    Stretches that an earlier one equals come as a whole and without a digest: the earlier one has all of their windows.
    """
    anchors = staged(window_anchors(docs, size))
    several = staged(anchors.groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = staged(anchors.join(several, "anchor", "left_semi"))
    place = F.struct("id", "first")
    origins = staged(runs.groupBy("anchor", "stretch").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n"))
    apart = (F.col("id") != F.col("origin.id")) | (F.col("first") >= F.col("origin.first") + F.col("windows") + size - 1)
    runs = staged(runs.join(origins, ["anchor", "stretch"], "left").select("id", "first", "windows", "anchor", F.coalesce(apart, F.lit(False)).alias("whole")))
    # Where all other runs of an anchor repeat one as a whole, its windows have nothing left to be compared with.
    others = runs.where("not whole")
    compared = others.join(staged(others.groupBy("anchor").count().where("count > 1").select("anchor")), "anchor", "left_semi")
    runs = runs.where("whole").unionByName(compared).groupBy("id").agg(F.collect_list(F.struct("first", "windows", "whole")).alias("runs"))
    return hashed_windows(docs.join(runs, "id"), size)


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` less ``spans`` and one white space for each: a line that is left empty goes with its break."""
    pieces, kept, at = [], "", 0  # kept: the last character that stays
    for start, end in spans:
        if start > at:
            pieces.append(text[at:start])
            kept = text[start - 1]
        at = end
        if end < len(text) and (text[end] != "\n" or kept in ("", "\n")):
            at = end + 1
        elif kept.isspace():  # nothing follows on this line: the white space before goes instead
            pieces[-1] = pieces[-1][:-1]
    return "".join([*pieces, text[at:]])


def cut_spans(rows: DataFrame) -> DataFrame:
    """Cut the sorted ``removed`` spans from ``text``; those that overlap become one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                joined: list[tuple[int, int]] = []
                for span in spans.as_py() or ():
                    start, end = span["start"], span["end"]
                    if joined and start < joined[-1][1]:
                        joined[-1] = joined[-1][0], max(end, joined[-1][1])
                    else:
                        joined.append((start, end))
                texts.append(without_spans(text.as_py(), joined))
                removed.append([{"start": start, "end": end} for start, end in joined])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, batch.schema.field(2).type)],
                                             ["id", "text", "removed"])

    return rows.select("id", "text", "removed").mapInArrow(cut, "id long, text string, removed array<struct<start int, end int>>")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 5, passage_words: int = 50) -> DataFrame:
    """``key, text, n_removed, removed`` per document: the text without repeated lines and passages, and their original offsets.

    Words are compared in lower case with white space evened out. Lines of at least ``min_words`` words are compared as a whole,
    passages of at least ``passage_words`` words wherever they begin and end, across lines too; what is shorter stays.
    A repeat within a document is removed as well, unless it overlaps the first occurrence. A null text gives an empty one.
    Keys are unique whole numbers; rows with a null key are left out. Other columns are ignored.
    """
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    units = staged(hashed_lines(source, min_words).unionByName(repeatable_windows(source, passage_words)))
    place = F.struct("id", "start", "end")
    first = staged(units.where("digest is not null").groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = units.join(first, "digest").where((F.col("id") != F.col("first.id")) | (F.col("start") >= F.col("first.end")))
    repeats = repeats.select("id", "start", "end").unionByName(units.where("digest is null").select("id", "start", "end"))
    # Written in between, so that the units' shuffle is over before that of the texts.
    removed = staged(repeats.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")))
    return cut_spans(source.join(removed, "id", "left")).select(
        F.col("id").alias(key), "text", F.size("removed").alias("n_removed"), "removed")
