"""Data-quality checks: table profiles, key integrity and late landings.

Profiles group each table by all of its columns once, which yields the
stored row count, the distinct row count and the missing cells in a
single aggregate pass. Key checks aggregate the child side by key before
joining it to the parent keys, so the join sees one row per distinct key,
not one per child row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas as S
from shelfcast.functions import hours_between
from shelfcast.operators.cleaning import CLEAN_SALES_CTE, dedupe_table

PROFILE_COLUMNS = ("dataset", "rows", "columns", "duplicate_rows", "missing_cells")


def _null_cells(df: DataFrame) -> "F.Column":
    """Number of missing cells in a row; a NaN double counts as missing."""
    terms = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        terms.append(missing.cast("bigint"))
    return reduce(lambda a, b: a + b, terms) if terms else F.lit(0).cast("bigint")


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with their stored multiplicity and missing cells."""
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("__copies"))
    return grouped.select(F.col("__copies"), _null_cells(df).alias("__missing"))


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Profile a table as stored: rows, columns, duplicate rows, missing cells."""
    d = _distinct_rows(df)
    return d.agg(
        F.lit(name).alias("dataset"),
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"),
        (F.coalesce(F.sum("__copies"), F.lit(0)) - F.count("*")).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.col("__copies") * F.col("__missing")), F.lit(0)).cast("bigint")
        .alias("missing_cells"),
    )


def deduped_profile(df: DataFrame, name: str) -> DataFrame:
    """Profile of a table after dropping exact duplicates; duplicate_rows = rows dropped."""
    d = _distinct_rows(df)
    return d.agg(
        F.lit(name).alias("dataset"),
        F.count("*").cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"),
        (F.coalesce(F.sum("__copies"), F.lit(0)) - F.count("*")).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum("__missing"), F.lit(0)).cast("bigint").alias("missing_cells"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per side table, as stored."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


def _orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows, and child rows whose key no parent holds (NULL-safe, exact text)."""
    per_key = child.groupBy(F.col(key).cast("string").alias("__k")).agg(F.count("*").alias("__n"))
    parents = (parent.select(F.col(parent_key).cast("string").alias("__pk")).distinct()
               .withColumn("__found", F.lit(True)))
    joined = per_key.join(parents, per_key["__k"].eqNullSafe(parents["__pk"]), "left")
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("__found").isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
    )


def orphan_keys(inventory: DataFrame, flags: DataFrame, sku_master: DataFrame,
                store_master: DataFrame) -> DataFrame:
    """Stock and flag rows (deduplicated) whose SKU or store key the masters lack."""
    inv = dedupe_table(inventory)
    flg = dedupe_table(flags)
    checks = [
        ("inventory_sku", _orphan_count(inv, "sku_id", sku_master, "sku_id")),
        ("inventory_store", _orphan_count(inv, "store_id", store_master, "store_id")),
        ("flag_sku", _orphan_count(flg, "sku_id", sku_master, "sku_id")),
    ]
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("check_name"), "child_rows", "orphan_rows") for name, df in checks])


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Deduplicated profile of each side table plus the two key checks."""
    profiles = [deduped_profile(tables[name], name) for name in S.SIDE_TABLES]
    orphans = orphan_keys(tables[S.INVENTORY], tables[S.FLAGS], tables[S.SKU_MASTER],
                          tables[S.STORE_MASTER])
    inv = orphans.filter(F.col("check_name").isin("inventory_sku", "inventory_store")).agg(
        F.lit("inventory_fk_check").alias("dataset"),
        F.max("child_rows").alias("rows"),
        F.lit(0).cast("bigint").alias("columns"),
        F.lit(0).cast("bigint").alias("duplicate_rows"),
        F.sum("orphan_rows").cast("bigint").alias("missing_cells"))
    flg = orphans.filter(F.col("check_name") == "flag_sku").select(
        F.lit("flag_fk_check").alias("dataset"),
        F.col("child_rows").alias("rows"),
        F.lit(0).cast("bigint").alias("columns"),
        F.lit(0).cast("bigint").alias("duplicate_rows"),
        F.col("orphan_rows").alias("missing_cells"))
    return reduce(DataFrame.unionByName, profiles + [inv, flg]).select(*PROFILE_COLUMNS)


SALES_KEY_CHECKS = ("sku_id", "store_id", "customer_id", "promo_id")


def sales_orphan_keys(spark: SparkSession, clean: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """Clean lines whose product, store, customer or promotion key its master lacks.

    ``masters`` maps each key column to its master table. The fact is read
    once: every line is unpivoted into its four keys and pre-aggregated per
    key, so the join to the masters sees one row per distinct key.
    """
    keyed = clean.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("check_name"), F.col(k).alias("key")) for k in SALES_KEY_CHECKS
        ])).alias("c"), "quantity",
    ).select("c.check_name", "c.key", "quantity").filter(F.col("key").isNotNull())
    per_key = keyed.groupBy("check_name", "key").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("units"))
    parents = reduce(DataFrame.unionByName, [
        masters[k].select(F.lit(k).alias("check_name"), F.col(k).alias("key")) for k in SALES_KEY_CHECKS
    ]).filter(F.col("key").isNotNull()).distinct().withColumn("found", F.lit(True))
    orphan = F.col("found").isNull()
    stats = (per_key.join(parents, ["check_name", "key"], "left")
             .groupBy("check_name")
             .agg(F.sum("n").alias("rows_checked"),
                  F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
                  F.sum(F.when(orphan, F.col("units")).otherwise(0.0)).alias("orphan_units"),
                  F.count(F.when(orphan, 1)).alias("orphan_keys")))
    names = spark.createDataFrame([(k,) for k in SALES_KEY_CHECKS], "check_name string")
    return names.join(stats, "check_name", "left").select(
        "check_name",
        F.coalesce("rows_checked", F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_units", F.lit(0.0)).cast("double").alias("orphan_units"),
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"),
    )


def late_sales_by_week(clean: DataFrame, grace_days: int = 8) -> DataFrame:
    """Per sale week: lines, lines landed after the week's figures were due, and the worst delay.

    ``clean`` must carry ``loaded_at`` (the earliest landing of each line's
    copies). A line is late when it landed at or after week_start +
    ``grace_days`` days; the delay is measured from the end of the week.
    """
    due = F.date_add("week_start", grace_days).cast("timestamp_ntz")
    week_end = F.date_add("week_start", 7).cast("timestamp_ntz")
    late = F.col("loaded_at") >= due
    return (clean.groupBy("week_start")
            .agg(F.count("*").cast("bigint").alias("lines"),
                 F.count(F.when(late, 1)).cast("bigint").alias("late_lines"),
                 F.coalesce(F.sum(F.when(late, F.col("quantity"))), F.lit(0.0)).alias("late_units"),
                 F.max(hours_between(week_end, F.col("loaded_at"))).alias("max_delay_hours")))


# Reference SQL (DuckDB) for the quality queries, used by the tests.
# Stored columns of each side table; a trailing '*' marks a double column,
# where NaN counts as a missing cell.
SIDE_TABLE_COLUMNS = {
    "sku_master": ("sku_id", "sku_name", "category", "brand", "unit_price*", "cost_price*",
                   "pack_size", "launch_date"),
    "inventory_snapshot": ("store_id", "sku_id", "stock_on_hand", "reorder_point", "safety_stock",
                           "snapshot_date"),
    "store_master": ("store_id", "store_name", "city", "region", "store_format", "open_date",
                     "floor_sqft*"),
    "customer_master": ("customer_id", "segment", "city", "signup_date", "loyalty_tier",
                        "loyalty_points"),
    "promotions": ("promo_id", "promo_name", "promo_type", "discount_pct*", "start_date",
                   "end_date", "channel"),
    "sku_inventory_flags": ("sku_id", "flag", "flagged_on"),
}


def _missing_sql(columns) -> str:
    terms = []
    for c in columns:
        if c.endswith("*"):
            terms.append(f"CAST(({c[:-1]} IS NULL OR isnan({c[:-1]})) AS BIGINT)")
        else:
            terms.append(f"CAST({c} IS NULL AS BIGINT)")
    return " + ".join(terms)


PROFILE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, count(*) AS rows, CAST({len(cols)} AS BIGINT) AS columns, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
    f"CAST(COALESCE(sum({_missing_sql(cols)}), 0) AS BIGINT) AS missing_cells FROM {t}"
    for t, cols in SIDE_TABLE_COLUMNS.items())

_ORPHAN_CTE = """
inv AS (SELECT DISTINCT * FROM inventory_snapshot),
flg AS (SELECT DISTINCT * FROM sku_inventory_flags),
parent_skus AS (SELECT DISTINCT CAST(sku_id AS VARCHAR) AS k FROM sku_master),
parent_stores AS (SELECT DISTINCT CAST(store_id AS VARCHAR) AS k FROM store_master),
orphans AS (
  SELECT 'inventory_sku' AS check_name, count(*) AS child_rows,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parent_skus p
                                            WHERE p.k IS NOT DISTINCT FROM inv.sku_id)) AS orphan_rows
  FROM inv
  UNION ALL
  SELECT 'inventory_store', count(*),
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parent_stores p
                                            WHERE p.k IS NOT DISTINCT FROM inv.store_id))
  FROM inv
  UNION ALL
  SELECT 'flag_sku', count(*),
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parent_skus p
                                            WHERE p.k IS NOT DISTINCT FROM flg.sku_id))
  FROM flg)
"""

ORPHAN_KEYS_SQL = f"WITH {_ORPHAN_CTE} SELECT * FROM orphans"

DATA_QUALITY_REPORT_SQL = f"WITH {_ORPHAN_CTE} " + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, count(*) AS rows, CAST({len(cols)} AS BIGINT) AS columns, "
    f"(SELECT count(*) FROM {t}) - count(*) AS duplicate_rows, "
    f"CAST(COALESCE(sum({_missing_sql(cols)}), 0) AS BIGINT) AS missing_cells "
    f"FROM (SELECT DISTINCT * FROM {t})"
    for t, cols in SIDE_TABLE_COLUMNS.items()) + """
UNION ALL
SELECT 'inventory_fk_check', max(child_rows), 0, 0, CAST(sum(orphan_rows) AS BIGINT)
FROM orphans WHERE check_name IN ('inventory_sku', 'inventory_store')
UNION ALL
SELECT 'flag_fk_check', child_rows, 0, 0, orphan_rows FROM orphans WHERE check_name = 'flag_sku'
"""

_SALES_KEY_MASTERS = (("sku_id", "sku_master"), ("store_id", "store_master"),
                      ("customer_id", "customer_master"), ("promo_id", "promotions"))

SALES_ORPHAN_KEYS_SQL = f"""
WITH {CLEAN_SALES_CTE},
checked AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{k}' AS check_name, c.{k} AS key, c.quantity, m.k IS NULL AS orphan "
    f"FROM clean c LEFT JOIN (SELECT DISTINCT {k} AS k FROM {t} WHERE {k} IS NOT NULL) m "
    f"ON c.{k} = m.k WHERE c.{k} IS NOT NULL"
    for k, t in _SALES_KEY_MASTERS) + """)
SELECT n.check_name, count(key) AS rows_checked,
       count(key) FILTER (WHERE orphan) AS orphan_rows,
       COALESCE(sum(quantity) FILTER (WHERE orphan), 0.0) AS orphan_units,
       count(DISTINCT key) FILTER (WHERE orphan) AS orphan_keys
FROM (VALUES ('sku_id'), ('store_id'), ('customer_id'), ('promo_id')) n(check_name)
LEFT JOIN checked USING (check_name)
GROUP BY n.check_name
"""

LATE_SALES_BY_WEEK_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT week_start, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at >= week_start + INTERVAL 8 DAY) AS late_lines,
       COALESCE(sum(quantity) FILTER (WHERE loaded_at >= week_start + INTERVAL 8 DAY), 0.0) AS late_units,
       max(epoch_us(loaded_at) - epoch_us(CAST(week_start + INTERVAL 7 DAY AS TIMESTAMP)))
         / 3600000000.0 AS max_delay_hours
FROM clean GROUP BY week_start
"""
