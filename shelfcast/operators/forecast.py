"""Recursive multi-week forecasting from each SKU's recent history.

The forecast state is one row per SKU holding its last 52 weekly values as
an array. Each step builds the twelve features from that array with
built-in array functions, scores them, clips the score at zero and appends
it to the array, so the next step reads the forecast as history. The
driver loops over the ``horizon`` steps only, never over SKUs; every step
is a narrow projection over the state rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.functions import iso_week, yearly_cosine, yearly_sine
from shelfcast.operators.panel import PANEL_CTE

HISTORY_WEEKS = 52

# Fixed linear scorer: prediction = max(0, 0.25 lag1 + 0.25 lag52 + 0.5 roll4).
FIXED_WEIGHTS = {"lag1": 0.25, "lag52": 0.25, "roll4": 0.5}

Scorer = Callable[[DataFrame], DataFrame]


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def history_state(panel: DataFrame, cutoff) -> DataFrame:
    """Per SKU: units of its latest weeks up to ``cutoff`` (at most 52), oldest first.

    ``panel`` is the coded dense panel, partitioned by sku_id, so the
    grouping needs no shuffle. A SKU without weeks before the cutoff gets
    an empty history.
    """
    c = F.lit(as_date(cutoff))
    in_range = (F.col("week_start") <= c) & (F.col("week_start") > F.date_sub(c, 7 * HISTORY_WEEKS))
    return (panel.groupBy("sku_id")
            .agg(F.first("category_code").alias("category_code"),
                 F.array_sort(F.collect_list(F.when(in_range, F.struct("week_start", "units_sold"))))
                 .alias("_h"))
            .select("sku_id", F.col("category_code").cast("int").alias("category_code"),
                    F.transform("_h", lambda s: s["units_sold"].cast("double")).alias("history")))


def _lag(h: Column, k: int) -> Column:
    return F.coalesce(F.try_element_at(h, F.lit(-k)), F.lit(0.0))


def _tail_mean(h: Column, n: int) -> Column:
    size = F.least(F.lit(n), F.size(h))
    total = F.aggregate(F.slice(h, -size, size), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(size > 0, total / size).otherwise(F.lit(0.0))


def history_feature_columns(h: Column, week: dt.date) -> list[Column]:
    """The eleven features of week ``week`` computed from history array ``h``.

    A lag beyond the history is 0; a mean over a short history uses the
    values present, or 0 when there are none.
    """
    woy = iso_week(F.lit(week))
    return ([_lag(h, k).alias(f"lag{k}") for k in S.LAGS]
            + [_tail_mean(h, n).alias(f"roll{n}") for n in S.ROLL_WINDOWS]
            + [yearly_sine(woy).alias("sin52"), yearly_cosine(woy).alias("cos52")])


def step_features(state: DataFrame, cutoff) -> DataFrame:
    """Features for the week after ``cutoff`` from each SKU's history alone."""
    week = as_date(cutoff) + dt.timedelta(days=7)
    return state.select(F.lit(week).alias("week_start"), "sku_id",
                        *history_feature_columns(F.col("history"), week), "category_code")


class LinearScorer:
    """A fixed linear combination of features, clipped at 0 by the recursion.

    Being a pure expression, it lets the whole recursion run as one
    ``aggregate`` higher-order function over the history array.
    """

    def __init__(self, weights: dict[str, float]):
        self.weights = dict(weights)

    def expression(self, features: dict[str, Column]) -> Column:
        expr = None
        for name, w in self.weights.items():
            term = features[name] * F.lit(float(w))
            expr = term if expr is None else expr + term
        return expr


def fixed_weight_scorer(weights: dict[str, float] = FIXED_WEIGHTS) -> LinearScorer:
    return LinearScorer(weights)


def _features_of(h: Column, week: Column, category_code: Column) -> dict[str, Column]:
    woy = iso_week(week)
    feats = {f"lag{k}": _lag(h, k) for k in S.LAGS}
    feats.update({f"roll{n}": _tail_mean(h, n) for n in S.ROLL_WINDOWS})
    feats.update({"sin52": yearly_sine(woy), "cos52": yearly_cosine(woy), "category_code": category_code})
    return feats


def _keep_last(h: Column) -> Column:
    return F.slice(h, F.greatest(F.size(h) - (HISTORY_WEEKS - 1), F.lit(1)), HISTORY_WEEKS)


def _expression_forecast(state: DataFrame, start: dt.date, scorer: LinearScorer, horizon: int) -> DataFrame:
    init = F.struct(
        F.col("history").alias("h"),
        F.array().cast("array<struct<week_start:date,prediction:double>>").alias("out"))

    def step(acc: Column, k: Column) -> Column:
        week = F.date_add(F.lit(start), k * 7)
        p = F.greatest(scorer.expression(_features_of(acc["h"], week, F.col("category_code")))
                       .cast("double"), F.lit(0.0))
        return F.struct(
            _keep_last(F.concat(acc["h"], F.array(p))).alias("h"),
            F.array_append(acc["out"], F.struct(week.alias("week_start"), p.alias("prediction")))
            .alias("out"))

    run = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)
    return (state.select("sku_id", F.inline(run["out"]))
            .select("week_start", "sku_id", "prediction"))


# Steps between lineage cuts of the stepwise recursion.
CHECKPOINT_EVERY = 4


def _stepwise_forecast(state: DataFrame, start: dt.date, scorer: Scorer, horizon: int) -> DataFrame:
    cur = state.select("sku_id", "category_code", F.col("history").alias("_h"),
                       F.array().cast("array<struct<week_start:date,prediction:double>>").alias("_out"))
    for k in range(1, horizon + 1):
        week = start + dt.timedelta(days=7 * k)
        feats = cur.select("sku_id", "category_code", "_h", "_out",
                           *history_feature_columns(F.col("_h"), week))
        scored = scorer(feats)
        p = F.greatest(F.col("prediction").cast("double"), F.lit(0.0))
        cur = scored.select(
            "sku_id", "category_code",
            _keep_last(F.concat(F.col("_h"), F.array(p))).alias("_h"),
            F.array_append("_out", F.struct(F.lit(week).alias("week_start"), p.alias("prediction")))
            .alias("_out"),
        )
        # Every few steps the state (one row per SKU) is written to the
        # shared checkpoint folder: the plan stays a few steps deep, and a
        # lost executor recomputes at most that many steps.
        if k % CHECKPOINT_EVERY == 0 and k < horizon:
            cur = cur.checkpoint(eager=True)
    return cur.select("sku_id", F.inline("_out")).select("week_start", "sku_id", "prediction")


def recursive_forecast(state: DataFrame, cutoff, scorer, horizon: int = 8) -> DataFrame:
    """Forecast ``horizon`` weeks after ``cutoff``, each step feeding the next.

    ``state`` is ``history_state`` at the cutoff. Every prediction is
    clipped at 0 and appended unrounded to the history; only the last 52
    values are read. ``scorer`` is either a ``LinearScorer`` (the whole
    recursion then runs inside one higher-order expression) or a function
    adding a ``prediction`` column to a DataFrame of the twelve features,
    such as a fitted model's scorer. Returns (week_start, sku_id, prediction).
    """
    start = as_date(cutoff)
    if isinstance(scorer, LinearScorer):
        return _expression_forecast(state, start, scorer, horizon)
    return _stepwise_forecast(state, start, scorer, horizon)


def final_forecast(panel: DataFrame, scorer, horizon: int = 8) -> DataFrame:
    """Forecast ``horizon`` weeks after the panel's latest week from each SKU's history."""
    latest = panel.agg(F.max("week_start")).first()[0]
    return recursive_forecast(history_state(panel, latest), latest, scorer, horizon)


def seasonal_naive_forecast(state: DataFrame, cutoff, horizon: int = 8) -> DataFrame:
    """Seasonal-naive forecast: week c + 7k gets the SKU's units 364 days earlier.

    Read straight from the 52-week history (the week c + 7k - 364 is the
    (53 - k)-th last value), 0 when that week lies before the calendar.
    """
    if not 1 <= horizon <= HISTORY_WEEKS:
        raise ValueError(f"seasonal-naive horizon must be 1..{HISTORY_WEEKS} weeks")
    start = as_date(cutoff)
    items = [F.struct(F.lit(start + dt.timedelta(days=7 * k)).alias("week_start"),
                      F.coalesce(F.try_element_at("history", F.lit(-(HISTORY_WEEKS + 1 - k))),
                                 F.lit(0.0)).alias("prediction"))
             for k in range(1, horizon + 1)]
    return state.select("sku_id", F.inline(F.array(*items))).select("week_start", "sku_id", "prediction")


# Reference SQL (DuckDB) for the forecasting queries, used by the tests. The
# recursion runs as a recursive CTE over per-SKU history lists.
_LATEST = "(SELECT max(week_start) FROM calendar)"

HISTORY_CTE = f"""
{PANEL_CTE},
hist AS (
  SELECT sku_id, first(category_code) AS category_code,
         COALESCE(list(units_sold ORDER BY week_start)
                  FILTER (WHERE week_start <= {_LATEST} AND week_start > {_LATEST} - 364),
                  []::DOUBLE[]) AS history
  FROM panel GROUP BY sku_id)
"""

HISTORY_STATE_SQL = f"WITH {HISTORY_CTE} SELECT sku_id, category_code, history FROM hist"

STEP_FEATURES_SQL = f"""
WITH {HISTORY_CTE}
SELECT CAST({_LATEST} + 7 AS DATE) AS week_start, sku_id,
       COALESCE(history[-1], 0.0) AS lag1, COALESCE(history[-2], 0.0) AS lag2,
       COALESCE(history[-4], 0.0) AS lag4, COALESCE(history[-13], 0.0) AS lag13,
       COALESCE(history[-26], 0.0) AS lag26, COALESCE(history[-52], 0.0) AS lag52,
       COALESCE(list_avg(history[-4:]), 0.0) AS roll4,
       COALESCE(list_avg(history[-13:]), 0.0) AS roll13,
       COALESCE(list_avg(history[-52:]), 0.0) AS roll52,
       sin(2 * pi() * week({_LATEST} + 7) / 52) AS sin52,
       cos(2 * pi() * week({_LATEST} + 7) / 52) AS cos52,
       category_code
FROM hist
"""

SEASONAL_NAIVE_FORECAST_CTE = f"""
{PANEL_CTE},
horizon AS (SELECT CAST({_LATEST} + CAST(7 * k AS INTEGER) AS DATE) AS week_start FROM range(1, 9) t(k)),
naive_forecast AS (
  SELECT h.week_start, m.sku_id, COALESCE(p.units_sold, 0.0) AS prediction
  FROM horizon h JOIN master m ON TRUE
  LEFT JOIN panel p ON p.sku_id = m.sku_id AND p.week_start = h.week_start - 364)
"""

SEASONAL_NAIVE_FORECAST_SQL = f"WITH {SEASONAL_NAIVE_FORECAST_CTE} SELECT * FROM naive_forecast"

FIXED_WEIGHT_RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE {HISTORY_CTE},
steps(k, sku_id, h, prediction) AS (
  SELECT 0, sku_id, history, CAST(NULL AS DOUBLE) FROM hist
  UNION ALL
  SELECT k + 1, sku_id, list_concat(h, [p])[-52:], p FROM (
    SELECT k, sku_id, h,
           greatest(0.0, 0.25 * COALESCE(h[-1], 0.0) + 0.25 * COALESCE(h[-52], 0.0)
                         + 0.5 * COALESCE(list_avg(h[-4:]), 0.0)) AS p
    FROM steps WHERE k < 8))
SELECT CAST({_LATEST} + CAST(7 * k AS INTEGER) AS DATE) AS week_start, sku_id, prediction FROM steps WHERE k > 0
"""
