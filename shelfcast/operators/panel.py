"""The dense SKU x week panel and the model features built on it.

Layout for scale: the panel is generated from the master SKUs after they
are hash-partitioned by ``sku_id``; each SKU's sold weeks arrive as one
small map (at most one entry per calendar week) through a single
aggregate on ``sku_id``. Exploding the calendar per SKU keeps that
partitioning, so the lag and rolling-mean windows, which are partitioned
by ``sku_id`` as well, run without another shuffle. Every SKU holds
exactly one row per calendar week, so this partitioning cannot skew even
when one product sells a third of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.functions import iso_week, yearly_cosine, yearly_sine
from shelfcast.operators.rollups import WEEKLY_CTE


def week_step():
    """A seven-day interval, the step between calendar weeks."""
    return F.make_dt_interval(F.lit(7))


PANEL_COLUMNS = ("week_start", "sku_id", "units_sold", "revenue", "category")


def week_calendar(weekly: DataFrame) -> DataFrame:
    """Every 7th day from the first to the last week_start with sales, gaps included."""
    bounds = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", week_step())).alias("week_start"))


def cyclic_features(df: DataFrame, period: int = 52) -> DataFrame:
    """Add sin52 and cos52: the position of the ISO week within a ``period``-week year.

    Week 53 lands on week 1 of the cycle.
    """
    woy = iso_week(F.col("week_start"))
    return df.withColumns({"sin52": yearly_sine(woy, period), "cos52": yearly_cosine(woy, period)})


def calendar_features(calendar: DataFrame) -> DataFrame:
    """ISO week, month and the yearly sine and cosine of each calendar week."""
    dated = calendar.select(
        "week_start",
        iso_week(F.col("week_start")).alias("week_of_year"),
        F.month("week_start").alias("month"),
    )
    return cyclic_features(dated)


def category_codes(sku_master: DataFrame) -> DataFrame:
    """0-based position of each category in code-point order; NULL gets -1.

    Runs over the distinct categories only (a handful of rows), so the
    global ordering window is cheap.
    """
    cats = sku_master.select("category").distinct()
    order = Window.orderBy(F.col("category").asc())
    ranked = cats.filter(F.col("category").isNotNull()).withColumn(
        "category_code", (F.row_number().over(order) - 1).cast("int"))
    nulls = cats.filter(F.col("category").isNull()).withColumn("category_code", F.lit(-1))
    return ranked.unionByName(nulls)


def master_skus(sku_master: DataFrame) -> DataFrame:
    """One row per master sku_id with its category and category code."""
    skus = (sku_master.select("sku_id", "category").filter(F.col("sku_id").isNotNull())
            .dropDuplicates(["sku_id"]))
    codes = category_codes(sku_master)
    return skus.join(codes, skus["category"].eqNullSafe(codes["category"]), "left").select(
        skus["sku_id"], skus["category"], F.coalesce(codes["category_code"], F.lit(-1)).alias("category_code"))


def coded_panel(weekly: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Dense panel with the category code, partitioned by sku_id."""
    lo = weekly.select(F.min("week_start")).scalar()
    hi = weekly.select(F.max("week_start")).scalar()
    sold = weekly.groupBy("sku_id").agg(F.map_from_entries(F.collect_list(
        F.struct("week_start", F.struct("units_sold", "revenue")))).alias("_sold"))
    skus = master_skus(sku_master).repartition("sku_id")
    with_sold = skus.join(sold, "sku_id", "left").withColumn("_weeks", F.sequence(lo, hi, week_step()))
    exploded = with_sold.select("sku_id", "category", "category_code", "_sold",
                                F.explode("_weeks").alias("week_start"))
    hit = F.element_at(F.col("_sold"), F.col("week_start"))
    return exploded.select(
        "week_start", "sku_id",
        F.coalesce(hit["units_sold"], F.lit(0.0)).alias("units_sold"),
        F.coalesce(hit["revenue"], F.lit(0.0)).alias("revenue"),
        "category", "category_code",
    )


def dense_panel(weekly: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Zero-filled weekly units and revenue for every master SKU and calendar week.

    Sold ids absent from the master drop out; unsold master SKUs stay with
    zeros. Rows = master SKUs x calendar weeks.
    """
    return coded_panel(weekly, sku_master).select(*PANEL_COLUMNS)


def _by_sku() -> Window:
    return Window.partitionBy("sku_id").orderBy("week_start")


def lag_columns(lags=S.LAGS) -> list[Column]:
    w = _by_sku()
    return [F.lag("units_sold", k).over(w).alias(f"lag{k}") for k in lags]


def rolling_columns(windows=S.ROLL_WINDOWS) -> list[Column]:
    """Mean of the previous ``n`` weeks (this week excluded); NULL until ``n`` exist."""
    out = []
    for n in windows:
        frame = _by_sku().rowsBetween(-n, -1)
        out.append(F.when(F.count("units_sold").over(frame) == n,
                          F.avg("units_sold").over(frame)).alias(f"roll{n}"))
    return out


def lag_features(panel: DataFrame, lags=S.LAGS) -> DataFrame:
    """Each SKU's units ``k`` weeks earlier; NULL before the calendar."""
    return panel.select("week_start", "sku_id", *lag_columns(lags))


def rolling_means(panel: DataFrame, windows=S.ROLL_WINDOWS) -> DataFrame:
    """Each SKU's mean units over the previous ``n`` weeks, this week excluded."""
    return panel.select("week_start", "sku_id", *rolling_columns(windows))


def feature_panel(panel: DataFrame) -> DataFrame:
    """Coded panel with all twelve features and the seasonal-naive value.

    One window pass (one sort per SKU partition) computes every lag and
    rolling mean; calendar features are plain expressions of week_start.
    """
    woy = iso_week(F.col("week_start"))
    w = _by_sku()
    return panel.select(
        "week_start", "sku_id", "units_sold", "category", "category_code",
        *lag_columns(), *rolling_columns(),
        yearly_sine(woy).alias("sin52"), yearly_cosine(woy).alias("cos52"),
        F.coalesce(F.lag("units_sold", 52).over(w), F.lit(0.0)).alias("naive52"),
    )


TRAINING_COLUMNS = ("week_start", "sku_id", "units_sold") + S.FEATURES


def training_frame(features: DataFrame) -> DataFrame:
    """Panel rows with all twelve features present (each SKU's 53rd week on)."""
    cond = None
    for f in S.FEATURES:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return features.filter(cond)


def seasonal_naive(features: DataFrame) -> DataFrame:
    """Per panel row: the same SKU's units 52 weeks earlier, 0 before the calendar."""
    return features.select("week_start", "sku_id", "units_sold", "naive52")


# Reference SQL (DuckDB) for the panel and feature queries, used by the tests.
PANEL_CTE = f"""
{WEEKLY_CTE},
calendar AS (
  SELECT CAST(ws AS DATE) AS week_start FROM (
    SELECT unnest(generate_series(CAST(min(week_start) AS TIMESTAMP),
                                  CAST(max(week_start) AS TIMESTAMP), INTERVAL 7 DAY)) AS ws
    FROM weekly)),
codes AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_code
  FROM (SELECT DISTINCT category FROM sku_master WHERE category IS NOT NULL)
  UNION ALL
  SELECT NULL, -1 WHERE EXISTS (SELECT 1 FROM sku_master WHERE category IS NULL)),
master AS (
  SELECT m.sku_id, m.category, COALESCE(k.category_code, -1) AS category_code
  FROM (SELECT sku_id, first(category) AS category FROM sku_master
        WHERE sku_id IS NOT NULL GROUP BY sku_id) m
  LEFT JOIN codes k ON k.category IS NOT DISTINCT FROM m.category),
weeks AS (SELECT list(week_start) AS all_weeks FROM calendar),
panel AS (
  SELECT g.week_start, g.sku_id, COALESCE(w.units_sold, 0.0) AS units_sold,
         COALESCE(w.revenue, 0.0) AS revenue, g.category, g.category_code
  FROM (SELECT unnest(all_weeks) AS week_start, sku_id, category, category_code
        FROM master JOIN weeks ON TRUE) g
  LEFT JOIN weekly w ON w.week_start = g.week_start AND w.sku_id = g.sku_id),
features AS (
  SELECT *,
    lag(units_sold, 1) OVER w AS lag1, lag(units_sold, 2) OVER w AS lag2,
    lag(units_sold, 4) OVER w AS lag4, lag(units_sold, 13) OVER w AS lag13,
    lag(units_sold, 26) OVER w AS lag26, lag(units_sold, 52) OVER w AS lag52,
    CASE WHEN count(units_sold) OVER w4 = 4 THEN avg(units_sold) OVER w4 END AS roll4,
    CASE WHEN count(units_sold) OVER w13 = 13 THEN avg(units_sold) OVER w13 END AS roll13,
    CASE WHEN count(units_sold) OVER w52 = 52 THEN avg(units_sold) OVER w52 END AS roll52,
    sin(2 * pi() * week(week_start) / 52) AS sin52,
    cos(2 * pi() * week(week_start) / 52) AS cos52
  FROM panel
  WINDOW w AS (PARTITION BY sku_id ORDER BY week_start),
         w4 AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         w13 AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING),
         w52 AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)),
training AS (
  SELECT week_start, sku_id, units_sold, lag1, lag2, lag4, lag13, lag26, lag52,
         roll4, roll13, roll52, sin52, cos52, category_code
  FROM features
  WHERE lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag4 IS NOT NULL AND lag13 IS NOT NULL
    AND lag26 IS NOT NULL AND lag52 IS NOT NULL AND roll4 IS NOT NULL AND roll13 IS NOT NULL
    AND roll52 IS NOT NULL AND sin52 IS NOT NULL AND cos52 IS NOT NULL
    AND category_code IS NOT NULL),
naive AS (
  SELECT p.week_start, p.sku_id, p.units_sold, COALESCE(q.units_sold, 0.0) AS naive52
  FROM panel p LEFT JOIN panel q ON q.sku_id = p.sku_id AND q.week_start = p.week_start - 364)
"""

WEEK_CALENDAR_SQL = f"WITH {PANEL_CTE} SELECT week_start FROM calendar"

DENSE_PANEL_SQL = f"WITH {PANEL_CTE} SELECT week_start, sku_id, units_sold, revenue, category FROM panel"

CALENDAR_FEATURES_SQL = f"""
WITH {PANEL_CTE}
SELECT week_start, CAST(week(week_start) AS INTEGER) AS week_of_year,
       CAST(month(week_start) AS INTEGER) AS month,
       sin(2 * pi() * week(week_start) / 52) AS sin52, cos(2 * pi() * week(week_start) / 52) AS cos52
FROM calendar
"""

CATEGORY_CODES_SQL = f"WITH {PANEL_CTE} SELECT category, category_code FROM codes"

LAG_FEATURES_SQL = f"""
WITH {PANEL_CTE}
SELECT week_start, sku_id, lag1, lag2, lag4, lag13, lag26, lag52 FROM features
"""

ROLLING_MEANS_SQL = f"WITH {PANEL_CTE} SELECT week_start, sku_id, roll4, roll13, roll52 FROM features"

TRAINING_FRAME_SQL = f"WITH {PANEL_CTE} SELECT * FROM training"

SEASONAL_NAIVE_SQL = f"WITH {PANEL_CTE} SELECT * FROM naive"
