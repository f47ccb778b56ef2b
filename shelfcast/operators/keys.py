"""Repairing product and store keys that were written differently from the masters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas as S

#: The key columns to repair, per table.
REPAIRED_KEYS = {S.SALES: ("sku_id", "store_id"), S.INVENTORY: ("sku_id", "store_id"), S.FLAGS: ("sku_id",)}


def normal_form(key: Column) -> Column:
    """A key without outer white space (no-break spaces too), in lower case."""
    return F.lower(F.regexp_replace(key, r"^[\s\x{A0}]+|[\s\x{A0}]+$", ""))


def unknown_keys(tables: dict[str, DataFrame], masters: dict[str, DataFrame]) -> DataFrame:
    """Every stored key that no master has, with its rows and the one master key of the same normal form.

    ``masters`` holds the master table of each key column. Returns table_name,
    key_column, stored_key, row_count and master_key, which is NULL where no
    master key or more than one has the normal form. NULL keys are not listed.
    """
    def stored(name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(c).alias("key_column"), F.col(c).alias("stored_key")) for c in REPAIRED_KEYS[name]))
        return tables[name].select(F.lit(name).alias("table_name"), F.inline(keys))

    counted = reduce(DataFrame.unionByName, map(stored, tables)).where("stored_key IS NOT NULL").groupBy(
        "table_name", "key_column", "stored_key").agg(F.count("*").alias("row_count"))
    known = reduce(DataFrame.unionByName, (master.select(F.lit(c).alias("key_column"), F.col(c).alias("stored_key")).distinct() for c, master in masters.items()))
    unknown = counted.join(known, ["key_column", "stored_key"], "left_anti").withColumn("normal", normal_form(F.col("stored_key")))
    unique = known.where("stored_key IS NOT NULL").groupBy("key_column", normal_form(F.col("stored_key")).alias("normal")).agg(
        F.count("*").alias("keys"), F.min("stored_key").alias("master_key")).where("keys = 1").drop("keys")
    return unknown.join(unique, ["key_column", "normal"], "left").select("table_name", "key_column", "stored_key", "row_count", "master_key")


def repair_keys(table: DataFrame, name: str, found: DataFrame) -> DataFrame:
    """The table with every stored key replaced by the master key found for it; all else stays."""
    columns = table.columns
    for c in REPAIRED_KEYS[name]:
        replaced = found.where((F.col("table_name") == name) & (F.col("key_column") == c) & F.col("master_key").isNotNull()).select(
            F.col("stored_key").alias("_stored"), F.col("master_key").alias("_master"))
        table = table.join(replaced, F.col(c) == F.col("_stored"), "left").withColumn(c, F.coalesce("_master", c)).select(*columns)
    return table


# Reference SQL (DuckDB), used by the tests.
_BLANKS = r"'^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'"
UNKNOWN_KEYS_SQL = f"""
WITH stored AS (
  SELECT 'sales_transactions' AS table_name, 'sku_id' AS key_column, sku_id AS stored_key FROM sales_transactions
  UNION ALL SELECT 'sales_transactions', 'store_id', store_id FROM sales_transactions
  UNION ALL SELECT 'inventory_snapshot', 'sku_id', sku_id FROM inventory_snapshot
  UNION ALL SELECT 'inventory_snapshot', 'store_id', store_id FROM inventory_snapshot
  UNION ALL SELECT 'sku_inventory_flags', 'sku_id', sku_id FROM sku_inventory_flags),
known AS (
  SELECT 'sku_id' AS key_column, sku_id AS master_key FROM sku_master
  UNION SELECT 'store_id', store_id FROM store_master)
SELECT table_name, key_column, stored_key, count(*) AS row_count,
       (SELECT CASE WHEN count(*) = 1 THEN min(master_key) END FROM known k
        WHERE k.key_column = s.key_column
          AND lower(regexp_replace(k.master_key, {_BLANKS})) = lower(regexp_replace(s.stored_key, {_BLANKS}))) AS master_key
FROM stored s
WHERE stored_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.key_column = s.key_column AND k.master_key = s.stored_key)
GROUP BY ALL
"""
