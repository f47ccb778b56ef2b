"""Incremental ingest jobs over landed sales lines.

* ``run_sales_stream``: a Structured Streaming query over a landing folder
  of sales files. Each micro-batch is merged into a ``LandedSalesStore``
  through ``foreachBatch``; the stream's checkpoint records which files
  were consumed and the store's commit log makes every merge happen once,
  so a restart after a stop neither loses nor double-counts a line.
* ``weekly_demand_upsert``: merges a sales table day by day (by the
  calendar day of ``loaded_at``) into the store, resuming at the first
  day not yet merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas as S
from shelfcast.streaming.store import LandedSalesStore

LANDED_COLUMNS = S.SALES_COLUMNS + ("loaded_at",)


def landed_schema() -> T.StructType:
    """Declared schema of landed sales files (the ten columns and loaded_at)."""
    types = S.DECLARED_TYPES[S.SALES]
    return T.StructType([T.StructField(c, types[c]) for c in ("txn_id",) + LANDED_COLUMNS])


def sales_stream(spark: SparkSession, landing_glob: str, files_per_batch: int = 1) -> DataFrame:
    """Landed sales files as a stream, read by their declared schema."""
    return (spark.readStream.schema(landed_schema())
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_glob)
            .select(*LANDED_COLUMNS))


def run_sales_stream(spark: SparkSession, landing_glob: str, store_root: str, checkpoint_dir: str,
                     files_per_batch: int = 1) -> LandedSalesStore:
    """Merge every landed file into the store, micro-batch by micro-batch, then stop.

    Runs with an available-now trigger: all files present when it starts
    are consumed in order of arrival, in batches of ``files_per_batch``
    files. Run it again (or on a schedule) to pick up newer files.
    """
    store = LandedSalesStore(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, int(batch_id))

    query = (sales_stream(spark, landing_glob, files_per_batch).writeStream
             .foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store


def landing_days(sales: DataFrame) -> list[dt.date]:
    """The calendar days on which lines landed, in order (one row per day)."""
    days = sales.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()
    return [r[0] for r in days if r[0] is not None]


def weekly_demand_upsert(spark: SparkSession, sales: DataFrame, store_root: str,
                         days_per_merge: int = 28) -> DataFrame:
    """Merge each day's landed lines, in day order, into a stored weekly demand table.

    ``sales`` holds the ten sales columns and ``loaded_at``. Consecutive
    days are merged ``days_per_merge`` at a time as one atomic commit (a
    group of daily batches is merged whole or not at all). A commit is
    numbered by its last day, so a rerun resumes at the first unmerged day,
    also where days have landed since, and re-merging changes nothing. Days
    must be complete when they are merged. Returns the table after the last
    merge.
    """
    store = LandedSalesStore(spark, store_root)
    merged = max(store.committed_batches(), default=0)
    days = [d for d in landing_days(sales) if d.toordinal() > merged]
    for i in range(0, len(days), days_per_merge):
        first, last = days[i], days[min(i + days_per_merge, len(days)) - 1]
        # A plain timestamp range, so the scan can skip row groups by their statistics.
        start = dt.datetime.combine(first, dt.time())
        stop = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
        batch = sales.filter((F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz"))
                             & (F.col("loaded_at") < F.lit(stop).cast("timestamp_ntz")))
        store.merge(batch.select(*LANDED_COLUMNS), last.toordinal())
    return store.weekly()
