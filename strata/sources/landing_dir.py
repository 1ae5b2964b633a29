"""A landing directory of dropped text files, read into the listing and line tables.

Spark's own text source leaves out empty files and those whose names start with ``_`` or ``.``, and one file that can't
be read fails the whole scan. Here the listing comes from the file system itself, and tasks open the files by path: each
reads a piece of one file, so that large files are spread out, and a piece that fails says so in its own row. Lines are
numbered within their piece first; running totals of the lines per piece make these the numbers within the file.

The folder is a path that all executors reach, or a URI that Arrow's file systems know.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.session import materialize

PIECE_BYTES = 32_000_000  # of a file that one row of work reads
OPENING_BYTES = 1_000_000  # what opening a file costs, as bytes read
READ_ON = 1_000_000  # bytes read at a time to finish the last line of a piece
ROWS_TOGETHER = 100_000
FILE_SCHEMA = "drop_id bigint, file_name string, dropped_at timestamp, size_bytes bigint, path string"
_PIECE_FIELDS = pa.schema([("drop_id", pa.int64()), ("piece", pa.int64()), ("row", pa.int64()), ("line", pa.string()),
                           ("line_count", pa.int64()), ("error", pa.string())])
_PIECE_SCHEMA = "drop_id bigint, piece bigint, row bigint, line string, line_count bigint, error string"


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every file directly inside ``folder``, empty ones included: ``drop_id, file_name, dropped_at, size_bytes, path``.

    ``drop_id`` is a hash of the name. A folder that doesn't exist has no files.
    """
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    found = store.get_file_info(pyarrow.fs.FileSelector(root, allow_not_found=True))
    files = [f for f in found if f.type == pyarrow.fs.FileType.File and fnmatchcase(f.base_name, glob)]
    rows = [(f.base_name, f.mtime, f.size, f"{folder.rstrip('/')}/{f.base_name}") for f in files]
    listed = spark.createDataFrame(rows, "file_name string, dropped_at timestamp, size_bytes bigint, path string")
    return listed.select(F.xxhash64("file_name").alias("drop_id"), "file_name", "dropped_at", "size_bytes", "path")


def piece_lines(store: pyarrow.fs.FileSystem, path: str, start: int, end: int, size: int) -> pa.Array:
    """The lines that begin in bytes ``start`` to ``end`` of a file, without their line breaks.

    A file that is no longer ``size`` bytes long, or not UTF-8, raises an error.
    """
    with store.open_input_file(path) as source:
        if source.size() != size:
            raise OSError(f"{source.size()} bytes instead of {size}")
        first = max(start - 1, 0)  # the byte before tells whether a line begins at ``start``
        data = source.read_at(end - first, first)
        data, at = data[data.find(b"\n") + 1 or len(data):] if start else data, end
        rest = []
        while data and not data.endswith(b"\n") and at < size:
            more = source.read_at(min(READ_ON, size - at), at)
            stop = more.find(b"\n") + 1
            rest.append(more[:stop or len(more)])
            at += len(more)
            if stop:
                break
    lines = b"".join([data, *rest]).split(b"\n")
    if not lines[-1]:
        lines.pop()
    return pa.array([line.removesuffix(b"\r") for line in lines], pa.binary()).cast(pa.string())


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for drop_id, uri, start, end, size in zip(*(c.to_pylist() for c in batch.columns)):
            lines, error = pa.array([], pa.string()), None
            try:
                store, path = pyarrow.fs.FileSystem.from_uri(uri.rpartition("/")[0])
                lines = piece_lines(store, f"{path}/{uri.rpartition('/')[2]}", start, end, size)
            except (OSError, pa.ArrowException) as e:  # fails alone; the other files go on
                error = f"{type(e).__name__}: {e}"[:500]
            for at in range(0, len(lines), ROWS_TOGETHER):
                part = lines.slice(at, ROWS_TOGETHER)
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([drop_id] * n, pa.int64()), pa.array([start] * n, pa.int64()), pa.array(range(at, at + n), pa.int64()), part,
                     pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())], schema=_PIECE_FIELDS)
            yield pa.RecordBatch.from_pylist([{"drop_id": drop_id, "piece": start, "line_count": len(lines), "error": error}], schema=_PIECE_FIELDS)


def read_pieces(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Lines of ``list_files`` rows with their piece and place in it, and a row with ``line_count`` and ``error`` per piece."""
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(piece_bytes).cast("bigint"))
    pieces = files.select("drop_id", "path", F.explode(starts).alias("start"), "size_bytes").select(
        "drop_id", "path", "start", F.least(F.col("start") + piece_bytes, "size_bytes").alias("end"), "size_bytes")
    tasks = files.sparkSession.sparkContext.defaultParallelism
    # A task reads many small files or a piece of a large one: one task and output file for each small file would cost more than reading it.
    total = files.agg(F.sum(F.col("size_bytes") + OPENING_BYTES)).first()[0] or 0
    return pieces.repartition(max(tasks, -(-total // PIECE_BYTES))).mapInArrow(_read_pieces, _PIECE_SCHEMA)


def file_outcomes(pieces: DataFrame) -> DataFrame:
    """``drop_id, line_count, error`` per file; a file with an unreadable piece has failed as a whole."""
    return pieces.where("line_count is not null").groupBy("drop_id").agg(F.sum("line_count").alias("line_count"), F.max("error").alias("error"))


def numbered_lines(pieces: DataFrame) -> DataFrame:
    """``drop_id, line_no, line``, numbered from 1 through all pieces of a file. Failed files have no lines."""
    ends = pieces.where("line_count is not null")
    whole, earlier = Window.partitionBy("drop_id"), Window.partitionBy("drop_id").orderBy("piece")
    before = ends.withColumns({"before": F.sum("line_count").over(earlier) - F.col("line_count"), "failed": F.max("error").over(whole)})
    before = before.where("failed is null and line_count > 0").select("drop_id", "piece", "before")
    lines = pieces.where("line_count is null").select("drop_id", "piece", "row", "line")
    return lines.join(bounded_broadcast(before), ["drop_id", "piece"]).select(
        "drop_id", (F.col("before") + F.col("row") + 1).cast("int").alias("line_no"), "line")


def read_landing_dir(spark: SparkSession, path: str, glob: str = "*", piece_bytes: int = PIECE_BYTES) -> tuple[DataFrame, DataFrame]:
    """``(drop_files, drop_lines)`` for the files directly inside ``path``; one that can't be read raises an error."""
    files = list_files(spark, path, glob)
    pieces = materialize(read_pieces(files, piece_bytes))
    failed = file_outcomes(pieces).where("error is not null").join(files, "drop_id").select("file_name", "error").first()
    if failed:
        raise OSError(f"{failed.file_name} in {path}: {failed.error}")
    return files.drop("path"), numbered_lines(pieces)
