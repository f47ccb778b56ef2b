"""Cleaning the sales fact and de-duplicating side tables.

Cleaning runs in a fixed order: drop copies, parse numbers, fill the
discount, drop incomplete lines, keep positive lines, then derive the week
start and the promotion flag. ``sales_rejects`` quarantines every stored
line that cleaning removes, with the first reason that removes it, so
clean lines plus rejected lines always add up to the stored lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas as S
from shelfcast.functions import number_key, parsed_number, week_start

# Two stored sales lines are copies when they agree on these columns, the
# quantity compared by its number when it parses.
_QKEY = "_quantity_key"
DEDUPE_KEY = tuple(c for c in S.SALES_COLUMNS if c != "quantity") + (_QKEY,)

CLEAN_COLUMNS = S.SALES_COLUMNS + ("week_start", "promo_flag")

# Copies of one line are regenerated in chunks of this many, so a line
# repeated millions of times never lands on one task.
COPY_CHUNK_ROWS = 10_000


def dedupe_table(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows (all columns compared, NULL equal to NULL)."""
    return df.dropDuplicates()


def _missing_double(c: Column) -> Column:
    """NaN counts as missing, like NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def dedupe_sales(sales: DataFrame) -> DataFrame:
    """One row per group of copies of a sales line, quantity already parsed.

    Runs as a hash aggregate with a map-side partial step, so even a line
    copied a billion times is collapsed before the shuffle (the aggregated
    quantity is the parsed double, which keeps the aggregate hash-based).
    When the input carries ``loaded_at`` the earliest landing time of the
    copies is kept.
    """
    keyed = sales.withColumn(_QKEY, number_key(F.col("quantity")))
    aggs = [F.min(parsed_number(F.col("quantity"))).alias("quantity")]
    if "loaded_at" in sales.columns:
        aggs.append(F.min("loaded_at").alias("loaded_at"))
    out = keyed.groupBy(*DEDUPE_KEY).agg(*aggs).drop(_QKEY)
    return out.select(*S.SALES_COLUMNS, *(["loaded_at"] if "loaded_at" in sales.columns else []))


def coerce_numbers(sales: DataFrame) -> DataFrame:
    """quantity text becomes a double; non-numbers and NaN become NULL."""
    text_qty = isinstance(sales.schema["quantity"].dataType, T.StringType)
    return sales.select(*[
        parsed_number(F.col("quantity")).alias("quantity") if c == "quantity" and text_qty
        else _missing_double(F.col(c)).alias(c) if c in ("unit_price", "total_value", "discount_pct")
        else F.col(c)
        for c in sales.columns
    ])


def fill_discount(sales: DataFrame) -> DataFrame:
    """A missing discount is no discount; a missing price stays missing."""
    return sales.withColumn("discount_pct", F.coalesce(F.col("discount_pct"), F.lit(0.0)))


def _incomplete(date: Column, sku: Column, qty: Column, value: Column) -> Column:
    return date.isNull() | sku.isNull() | qty.isNull() | value.isNull()


def drop_incomplete_sales(sales: DataFrame) -> DataFrame:
    """Drop lines without a date, product, quantity or line value."""
    return sales.filter(~_incomplete(F.col("date"), F.col("sku_id"), F.col("quantity"),
                                     F.col("total_value")))


def positive_sales(sales: DataFrame) -> DataFrame:
    """Keep sold lines: quantity above zero, value not negative (free items stay)."""
    return sales.filter((F.col("quantity") > 0) & (F.col("total_value") >= 0))


def with_week_start(sales: DataFrame) -> DataFrame:
    return sales.withColumn("week_start", week_start(F.col("date")))


def with_promo_flag(sales: DataFrame) -> DataFrame:
    """1 when the line names a promotion (checked against nothing), else 0."""
    return sales.withColumn("promo_flag", F.col("promo_id").isNotNull().cast("int"))


def clean_sales(sales: DataFrame) -> DataFrame:
    """Clean sales lines from the ten stored columns (``loaded_at`` optional).

    Columns: the ten sales columns with ``quantity`` as a double, plus
    ``week_start`` and ``promo_flag`` (and ``loaded_at``, the earliest
    landing of the copies, when the input has it). Keys stay as stored.
    """
    extra = ["loaded_at"] if "loaded_at" in sales.columns else []
    out = (sales.transform(dedupe_sales)
           .transform(coerce_numbers)
           .transform(fill_discount)
           .transform(drop_incomplete_sales)
           .transform(positive_sales)
           .transform(with_week_start)
           .transform(with_promo_flag))
    return out.select(*CLEAN_COLUMNS, *extra)


def _reject_reason(row_qty_text: Column) -> Column:
    qty = parsed_number(row_qty_text)
    value = _missing_double(F.col("total_value"))
    return (F.when(_incomplete(F.col("date"), F.col("sku_id"), qty, value), F.lit("incomplete"))
            .when(qty <= 0, F.lit("not_positive_quantity"))
            .when(value < 0, F.lit("negative_value")))


def sales_rejects(sales: DataFrame, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Every stored sales line that ``clean_sales`` removes, with its reason.

    Of each group of copies one line goes on: the copy that landed first
    (earliest ``loaded_at`` when the input has it), ties broken by the
    quantity text; every other copy is rejected as 'duplicate'. The line
    that goes on is rejected as 'incomplete', 'not_positive_quantity' or
    'negative_value', tested in that order, or reaches the clean table.

    Copies are counted with an aggregate (partial on the map side), never
    gathered, and regenerated from their count in chunks of ``chunk_rows``
    that are spread over tasks.
    """
    landed = F.col("loaded_at") if "loaded_at" in sales.columns else F.lit(None).cast("timestamp_ntz")
    stored = sales.select(*S.SALES_COLUMNS, landed.alias("_landed_at"))
    variants = (stored.withColumn(_QKEY, number_key(F.col("quantity")))
                .groupBy(*S.SALES_COLUMNS, _QKEY)
                .agg(F.count("*").alias("_copies"), F.min("_landed_at").alias("_landed")))
    group = Window.partitionBy(*DEDUPE_KEY)
    first = F.struct(F.col("_landed"), F.col("quantity"))
    variants = variants.withColumn("_keeper", F.min(first).over(group))
    is_keeper = first.eqNullSafe(F.col("_keeper"))
    extra = F.col("_copies") - is_keeper.cast("bigint")
    rejected = F.array(
        F.struct(is_keeper.cast("bigint").alias("_rejected"), _reject_reason(F.col("quantity")).alias("reason")),
        F.struct(extra.alias("_rejected"), F.lit("duplicate").alias("reason")))
    counted = variants.select(*S.SALES_COLUMNS, F.inline(
        F.filter(rejected, lambda r: (r["_rejected"] > 0) & r["reason"].isNotNull())))
    return regenerate_copies(counted, "_rejected", chunk_rows).select(*S.SALES_COLUMNS, "reason")


def regenerate_copies(df: DataFrame, count_col: str, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` (at least 1) times, in chunks spread over tasks.

    Each row is cut into chunks of at most ``chunk_rows`` copies; the chunks
    are hash-distributed before they are expanded.
    """
    left = F.col(count_col) - F.col("_chunk") * chunk_rows
    return (df.withColumn("_chunk", F.explode(F.expr(f"sequence(0L, ({count_col} - 1) div {chunk_rows})")))
            .repartition("_chunk", *df.columns)
            .withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(chunk_rows).cast("bigint"), left))))
            .drop("_i", "_chunk"))


# Reference SQL (DuckDB) for the cleaning queries, used by the tests. Copies
# are grouped on a quantity key that is the parsed number when the text is a
# finite decimal and the raw text otherwise.
_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
_QNUM = f"CASE WHEN regexp_full_match(quantity, {_DECIMAL}) THEN TRY_CAST(quantity AS DOUBLE) END"

CLEAN_SALES_CTE = f"""
sales_keyed AS (
  SELECT *, {_QNUM} AS qnum, COALESCE(CAST({_QNUM} AS VARCHAR), '~' || quantity) AS qkey
  FROM sales_transactions),
sales_copies AS (
  SELECT date, receipt_id, store_id, sku_id, customer_id, min(qnum) AS quantity, unit_price,
         total_value, discount_pct, promo_id, min(loaded_at) AS loaded_at
  FROM sales_keyed
  GROUP BY date, receipt_id, store_id, sku_id, customer_id, qkey, unit_price, total_value,
           discount_pct, promo_id),
clean AS (
  SELECT date, receipt_id, store_id, sku_id, customer_id, quantity,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
         total_value,
         COALESCE(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END, 0.0) AS discount_pct,
         promo_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(promo_id IS NOT NULL AS INTEGER) AS promo_flag, loaded_at
  FROM sales_copies
  WHERE date IS NOT NULL AND sku_id IS NOT NULL AND quantity IS NOT NULL
    AND total_value IS NOT NULL AND NOT isnan(total_value)
    AND quantity > 0 AND total_value >= 0)
"""

LOAD_SALES_SQL = """
SELECT date, receipt_id, store_id, sku_id, customer_id, quantity, unit_price, total_value,
       discount_pct, promo_id
FROM sales_transactions
"""

CLEAN_SALES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT date, receipt_id, store_id, sku_id, customer_id, quantity, unit_price, total_value,
       discount_pct, promo_id, week_start, promo_flag
FROM clean
"""

SALES_REJECTS_SQL = f"""
WITH keyed AS (
  SELECT date, receipt_id, store_id, sku_id, customer_id, quantity, unit_price, total_value,
         discount_pct, promo_id, loaded_at, {_QNUM} AS qnum,
         COALESCE(CAST({_QNUM} AS VARCHAR), '~' || quantity) AS qkey
  FROM sales_transactions),
numbered AS (
  SELECT *, row_number() OVER (
      PARTITION BY date, receipt_id, store_id, sku_id, customer_id, qkey, unit_price, total_value,
                   discount_pct, promo_id
      ORDER BY loaded_at, quantity NULLS FIRST) AS copy_no
  FROM keyed),
judged AS (
  SELECT *, CASE
      WHEN copy_no > 1 THEN 'duplicate'
      WHEN date IS NULL OR sku_id IS NULL OR qnum IS NULL OR total_value IS NULL
           OR isnan(total_value) THEN 'incomplete'
      WHEN qnum <= 0 THEN 'not_positive_quantity'
      WHEN total_value < 0 THEN 'negative_value' END AS reason
  FROM numbered)
SELECT date, receipt_id, store_id, sku_id, customer_id, quantity, unit_price, total_value,
       discount_pct, promo_id, reason
FROM judged WHERE reason IS NOT NULL
"""
