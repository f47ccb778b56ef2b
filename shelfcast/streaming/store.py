"""An append-only store that merges landed sales batches exactly once.

Both streaming jobs and the daily upsert feed batches of landed sales
lines into ``LandedSalesStore.merge``. The store keeps, under one root:

* ``lines/``   one 'kept' row per group of copies ever seen (the line that
               goes on, with its reject reason or NULL when it is clean)
               and one 'duplicate' row per later copy, partitioned by sale
               week; every row carries the batch and attempt that wrote it;
* ``weekly/batch=<n>/attempt=<id>/``  the weekly SKU demand rows of every
               week the batch touched, recomputed from all clean lines of
               those weeks.

A merge first appends its lines under a fresh attempt id, then writes its
weekly rows into a new folder named by batch and attempt. Spark's
``_SUCCESS`` marker in that folder is the commit: readers only see lines
and weekly rows of committed attempts, so a merge interrupted at any point
leaves nothing visible, re-merging a committed batch is a no-op, and
nothing is ever deleted or rewritten. Copies are recognised across batches
however far apart they land: hashes tell which lines may have a copy among
the batch or the kept groups of the weeks it touches, and those few are
compared in full; late lines update
their own week because every touched week is recomputed exactly, distinct
counts included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas as S
from shelfcast.functions import number_key, parsed_number, week_start
from shelfcast.operators import cleaning, rollups
from shelfcast.sources.outputs import list_dirs
from shelfcast.sources.tables import path_exists

_KEY_COLS = tuple(c for c in S.SALES_COLUMNS if c != "quantity")

# Spark's folder name for lines without a sale week.
NO_WEEK = "__HIVE_DEFAULT_PARTITION__"


def cleaning_schema():
    """Schema of clean sales lines with their landing time."""
    return T.StructType([
        T.StructField("date", T.TimestampNTZType()), T.StructField("receipt_id", T.StringType()),
        T.StructField("store_id", T.StringType()), T.StructField("sku_id", T.StringType()),
        T.StructField("customer_id", T.StringType()), T.StructField("quantity", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()), T.StructField("total_value", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()), T.StructField("promo_id", T.StringType()),
        T.StructField("week_start", T.DateType()), T.StructField("promo_flag", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ])


def lines_schema() -> T.StructType:
    """Schema of the stored lines."""
    declared = S.DECLARED_TYPES[S.SALES]
    columns = [(c, declared[c]) for c in _KEY_COLS] + [
        ("_qkey", T.StringType()), ("quantity_text", T.StringType()), ("quantity", T.DoubleType()),
        ("unit_price_clean", T.DoubleType()), ("discount_clean", T.DoubleType()), ("promo_flag", T.IntegerType()),
        ("loaded_at", T.TimestampNTZType()), ("reason", T.StringType()), ("role", T.StringType()),
        ("batch", T.IntegerType()), ("attempt", T.StringType()), ("week_start", T.DateType())]
    return T.StructType([T.StructField(name, dtype) for name, dtype in columns])


def _line_hash() -> Column:
    """Equal for copies of a line, and hardly ever for other lines."""
    return F.xxhash64(*_KEY_COLS, "_qkey")


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    cond = left["_qkey"].eqNullSafe(right["_qkey"])
    for c in _KEY_COLS:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


class LandedSalesStore:
    """Exactly-once merge target for batches of landed sales lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known_commits: dict[int, str] | None = None

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def commits(self) -> dict[int, str]:
        """Committed batches and the attempt that committed each.

        Listed from storage once per store object, then kept up to date by
        this object's own merges.
        """
        if self._known_commits is None:
            out = {}
            base = self._path("weekly")
            for batch_dir in list_dirs(self.spark, base):
                for attempt_dir in list_dirs(self.spark, f"{base}/{batch_dir}"):
                    if path_exists(self.spark, f"{base}/{batch_dir}/{attempt_dir}/_SUCCESS"):
                        out[int(batch_dir.split("=", 1)[1])] = attempt_dir.split("=", 1)[1]
            self._known_commits = out
        return dict(self._known_commits)

    def committed_batches(self) -> set[int]:
        return set(self.commits())

    def _lines(self, weeks: list | None = None, extra_attempt: str | None = None) -> DataFrame | None:
        """Committed lines, of the given sale weeks only if any are given; None where there are none."""
        path = self._path("lines")
        folders = list_dirs(self.spark, path)
        if weeks is not None:
            wanted = {f"week_start={NO_WEEK if w is None else w}" for w in weeks}
            folders = [f for f in folders if f in wanted]
        if not folders:
            return None
        attempts = list(self.commits().values()) + ([extra_attempt] if extra_attempt else [])
        reader = self.spark.read.schema(lines_schema()).option("basePath", path)
        data = reader.parquet(*([path] if weeks is None else [f"{path}/{f}" for f in folders]))
        return data.filter(F.col("attempt").isin(attempts))

    # ------------------------------------------------------------ merge

    def merge(self, rows: DataFrame, batch: int) -> bool:
        """Merge one batch of landed lines (ten sales columns and loaded_at).

        Returns False when the batch was merged before (nothing changes).
        """
        if batch in self.committed_batches():
            return False
        attempt = "a" + uuid.uuid4().hex  # never all digits, so read back as text
        rows = rows.persist()
        keyed = (rows.select(*S.SALES_COLUMNS, "loaded_at")
                 .withColumn("_qkey", number_key(F.col("quantity")))
                 .withColumn("week_start", week_start(F.col("date"))))
        weeks = [r[0] for r in keyed.select("week_start").distinct().collect()]

        prior = self._lines(weeks) if weeks else None
        seen = None if prior is None else prior.filter(F.col("role") == "kept").select(*_KEY_COLS, "_qkey").withColumn("_hash", _line_hash())
        keyed = keyed.withColumn("_hash", _line_hash())
        repeated = self._repeated(keyed, seen).persist()
        repeated.count()  # as its size is known now, it is broadcast where it is small
        single = keyed.join(repeated, "_hash", "left_anti").withColumn("_first_landed", F.col("loaded_at"))

        variants = (keyed.join(repeated, "_hash", "left_semi").groupBy(*S.SALES_COLUMNS, "_qkey", "week_start")
                    .agg(F.count("*").alias("_copies"), F.min("loaded_at").alias("_landed")))
        group = Window.partitionBy(*_KEY_COLS, "_qkey")
        first = F.struct(F.col("_landed"), F.col("quantity"))
        variants = (variants
                    .withColumn("_keeper", F.min(first).over(group))
                    .withColumn("_first_landed", F.min("_landed").over(group)))
        if seen is not None:
            seen = seen.join(repeated, "_hash", "left_semi").drop("_hash").withColumn("_seen", F.lit(True))
            variants = variants.join(seen, _key_match(variants, seen), "left").select(
                variants["*"], F.coalesce(seen["_seen"], F.lit(False)).alias("_seen"))
        else:
            variants = variants.withColumn("_seen", F.lit(False))

        is_keeper = (~F.col("_seen")) & first.eqNullSafe(F.col("_keeper"))
        qty = parsed_number(F.col("quantity"))
        value = F.nanvl(F.col("total_value"), F.lit(None).cast("double"))
        reason = (F.when(F.col("date").isNull() | F.col("sku_id").isNull() | qty.isNull() | value.isNull(),
                         F.lit("incomplete"))
                  .when(qty <= 0, F.lit("not_positive_quantity"))
                  .when(value < 0, F.lit("negative_value")))
        variants = variants.persist()  # read for the kept lines and for the copies
        wanted = (*S.SALES_COLUMNS, "_qkey", "week_start", "_first_landed")
        kept = single.select(*wanted).unionByName(variants.filter(is_keeper).select(*wanted)).select(
            *_KEY_COLS, "_qkey", F.col("quantity").alias("quantity_text"),
            qty.alias("quantity"),
            F.nanvl(F.col("unit_price"), F.lit(None).cast("double")).alias("unit_price_clean"),
            F.coalesce(F.nanvl(F.col("discount_pct"), F.lit(None).cast("double")), F.lit(0.0))
            .alias("discount_clean"),
            F.col("promo_id").isNotNull().cast("int").alias("promo_flag"),
            F.col("_first_landed").alias("loaded_at"),
            reason.alias("reason"), F.lit("kept").alias("role"), "week_start")
        extra = F.col("_copies") - F.when(is_keeper, F.lit(1)).otherwise(F.lit(0))
        dups = (cleaning.regenerate_copies(variants.withColumn("_extra", extra)
                                           .filter(F.col("_extra") > 0), "_extra")
                .select(*_KEY_COLS, "_qkey", F.col("quantity").alias("quantity_text"),
                        F.lit(None).cast("double").alias("quantity"),
                        F.lit(None).cast("double").alias("unit_price_clean"),
                        F.lit(None).cast("double").alias("discount_clean"),
                        F.lit(None).cast("int").alias("promo_flag"),
                        F.col("_landed").alias("loaded_at"),
                        F.lit("duplicate").alias("reason"), F.lit("duplicate").alias("role"),
                        "week_start"))
        new_lines = kept.unionByName(dups).select(
            "*", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
        new_lines.write.mode("append").partitionBy("week_start").parquet(self._path("lines"))

        self._write_weekly(batch, attempt, [w for w in weeks if w is not None])
        for held in (variants, repeated, rows):
            held.unpersist()
        return True

    @staticmethod
    def _repeated(landed: DataFrame, seen: DataFrame | None) -> DataFrame:
        """Hashes of the landed lines that may have a copy, among themselves or among the kept lines.

        Only hashes are shuffled for this. All other lines are known to be
        new, so that just the few in doubt are compared column by column.
        """
        hashes = landed.select("_hash", F.lit(1).alias("_landed"))
        if seen is not None:
            hashes = hashes.unionByName(seen.select("_hash", F.lit(0).alias("_landed")))
        return (hashes.groupBy("_hash").agg(F.count("*").alias("_lines"), F.max("_landed").alias("_landed"))
                .filter((F.col("_lines") > 1) & (F.col("_landed") == 1)).select("_hash"))

    def _write_weekly(self, batch: int, attempt: str, touched: list) -> None:
        """Recompute the touched weeks and write them; the write's marker commits the batch."""
        lines = self._lines(touched, attempt) if touched else None
        if lines is not None:
            weekly = rollups.weekly_sku_demand(self._as_clean(lines))
        else:
            empty = self.spark.createDataFrame([], cleaning_schema())
            weekly = rollups.weekly_sku_demand(empty)
        weekly.write.mode("errorifexists").parquet(
            f"{self._path('weekly')}/batch={batch}/attempt={attempt}")
        self.commits()
        self._known_commits[batch] = attempt

    @staticmethod
    def _as_clean(lines: DataFrame) -> DataFrame:
        return lines.filter((F.col("role") == "kept") & F.col("reason").isNull()).select(
            "date", "receipt_id", "store_id", "sku_id", "customer_id", "quantity",
            F.col("unit_price_clean").alias("unit_price"), "total_value",
            F.col("discount_clean").alias("discount_pct"), "promo_id", "week_start", "promo_flag",
            "loaded_at")

    # ------------------------------------------------------------ reads

    def _all_lines(self) -> DataFrame:
        lines = self._lines()
        if lines is None:
            raise FileNotFoundError(f"nothing merged yet under {self.root}")
        return lines

    def clean_sales(self) -> DataFrame:
        """All committed clean lines (clean_sales columns)."""
        return self._as_clean(self._all_lines()).select(*cleaning.CLEAN_COLUMNS)

    def rejects(self) -> DataFrame:
        """All committed rejected lines with their reason (sales_rejects columns)."""
        bad = self._all_lines().filter(F.col("reason").isNotNull())
        return bad.select(*[F.col("quantity_text").alias("quantity") if c == "quantity" else F.col(c)
                            for c in S.SALES_COLUMNS], "reason")

    def weekly(self) -> DataFrame:
        """The current weekly SKU demand table: per week, the rows of its latest merge."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"nothing merged yet under {self.root}")
        allv = (self.spark.read.parquet(self._path("weekly"))
                .filter(F.col("attempt").isin(list(commits.values()))))
        latest = allv.groupBy("week_start").agg(F.max("batch").alias("batch"))
        return allv.join(latest, ["week_start", "batch"], "left_semi").select(*S.WEEKLY_COLUMNS)
