"""A landing folder as a stream: run after run into one lasting sales table and file ledger.

Each run lists the folder and hands the sales files that are not settled yet to a stream, as one small listing file. The stream's
batch reads them, loads or rejects each, and writes the ledger last. A file that can't be read, such as one whose transfer is
still going on, is recorded as failed and comes again with the next run, while the others go on.

A run that was stopped leaves its listing, or its batch, unfinished. The next run finishes that first, under the same
number, and thereby overwrites whatever the stopped one had written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.ingest import DropStore, ingest_batch, read_ledger, settled_files
from strata.sources.csv_drop import is_sales_file
from strata.sources.landing_dir import FILE_SCHEMA, file_outcomes, list_files, numbered_lines, read_pieces

LISTING_SCHEMA = f"{FILE_SCHEMA}, run bigint"


@dataclass(frozen=True)
class FolderStore:
    """Where a folder's stream keeps its tables, listings and progress; all executors reach it."""

    root: str

    @property
    def drops(self) -> DropStore:
        return DropStore(f"{self.root}/drops")

    @property
    def listings(self) -> str:
        return f"{self.root}/listings"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def run_numbers(self) -> list[int]:
        """The runs that have a listing, also an empty or half-written one."""
        store, root = pyarrow.fs.FileSystem.from_uri(self.listings)
        found = store.get_file_info(pyarrow.fs.FileSelector(root, allow_not_found=True))
        return sorted(int(f.base_name.partition("=")[2]) for f in found if f.base_name.startswith("listing="))


def load_listed_files(listing: DataFrame, store: FolderStore) -> None:
    """The batch of one run: every listed file is loaded, rejected or failed."""
    spark, first = listing.sparkSession, listing.first()
    if first is None:
        return
    staged = f"{store.root}/_staging/pieces/run={first.run}"
    read_pieces(listing).write.mode("overwrite").parquet(staged)
    pieces = spark.read.parquet(staged)
    files = listing.join(file_outcomes(pieces).select("drop_id", "error"), "drop_id", "left")
    ingest_batch(spark, files.where("error is null"), numbered_lines(pieces), store.drops, first.run,
                 datetime.now(timezone.utc).replace(microsecond=0), partitions=("batch_id",), failed=files.where("error is not null"))


def _drain(spark: SparkSession, store: FolderStore) -> None:
    listings = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{store.listings}/listing=*/*.parquet")
    (listings.writeStream.foreachBatch(lambda listing, _: load_listed_files(listing, store))
     .option("checkpointLocation", store.checkpoint).trigger(availableNow=True).start().awaitTermination())


def run_folder_stream(spark: SparkSession, folder: str, store: FolderStore) -> int:
    """Take every sales file in ``folder`` that is neither loaded nor rejected; returns the number of this run, from 1."""
    earlier = store.run_numbers()
    if earlier:
        _drain(spark, store)  # what a stopped run has left
    run = max(earlier, default=0) + 1
    files = list_files(spark, folder).where(is_sales_file(F.col("file_name")))
    settled = settled_files(read_ledger(spark, store.drops))
    if settled is not None:
        files = files.join(settled.select("file_name"), "file_name", "left_anti")
    files.select(*(c.split()[0] for c in FILE_SCHEMA.split(", ")), F.lit(run).cast("bigint").alias("run")).coalesce(1).write.mode(
        "overwrite").parquet(f"{store.listings}/listing={run}")
    _drain(spark, store)
    return run
