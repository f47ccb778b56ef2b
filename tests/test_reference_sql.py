"""Each exact query against its reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shelfcast.operators import (backtest, buying, cleaning, explore, forecast, keys, panel, promotions, quality, replenish, risk,
                                 rollups, views)
from shelfcast.plans import on_tables as Q
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = {
    "load_sales": (Q.load_sales, cleaning.LOAD_SALES_SQL),
    "clean_sales": (Q.clean_sales, cleaning.CLEAN_SALES_SQL),
    "sales_rejects": (Q.sales_rejects, cleaning.SALES_REJECTS_SQL),
    "weekly_sku_demand": (Q.weekly_sku_demand, rollups.WEEKLY_SKU_DEMAND_SQL),
    "inventory_by_sku": (Q.inventory_by_sku, rollups.INVENTORY_BY_SKU_SQL),
    "store_weekly_demand": (Q.store_weekly_demand, rollups.STORE_WEEKLY_DEMAND_SQL),
    "anomaly_flags": (Q.anomaly_flags, rollups.ANOMALY_FLAGS_SQL),
    "sales_orphan_keys": (Q.sales_orphan_keys, quality.SALES_ORPHAN_KEYS_SQL),
    "late_sales_by_week": (Q.late_sales_by_week, quality.LATE_SALES_BY_WEEK_SQL),
    "profile_tables": (Q.profile_tables, quality.PROFILE_TABLES_SQL),
    "orphan_keys": (Q.orphan_keys, quality.ORPHAN_KEYS_SQL),
    "data_quality_report": (Q.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    "weekly_trend": (Q.weekly_trend, explore.WEEKLY_TREND_SQL),
    "top_skus": (Q.top_skus, explore.TOP_SKUS_SQL),
    "recent_weeks": (Q.recent_weeks, explore.RECENT_WEEKS_SQL),
    "recent_sku_demand": (Q.recent_sku_demand, explore.RECENT_SKU_DEMAND_SQL),
    "slow_movers": (Q.slow_movers, explore.SLOW_MOVERS_SQL),
    "seasonality": (Q.seasonality, explore.SEASONALITY_SQL),
    "week_calendar": (Q.week_calendar, panel.WEEK_CALENDAR_SQL),
    "dense_panel": (Q.dense_panel, panel.DENSE_PANEL_SQL),
    "calendar_features": (Q.calendar_features, panel.CALENDAR_FEATURES_SQL),
    "category_codes": (Q.category_codes, panel.CATEGORY_CODES_SQL),
    "lag_features": (Q.lag_features, panel.LAG_FEATURES_SQL),
    "rolling_means": (Q.rolling_means, panel.ROLLING_MEANS_SQL),
    "training_frame": (Q.training_frame, panel.TRAINING_FRAME_SQL),
    "seasonal_naive": (Q.seasonal_naive, panel.SEASONAL_NAIVE_SQL),
    "history_state": (Q.history_state, forecast.HISTORY_STATE_SQL),
    "step_features": (Q.step_features, forecast.STEP_FEATURES_SQL),
    "seasonal_naive_forecast": (Q.seasonal_naive_forecast, forecast.SEASONAL_NAIVE_FORECAST_SQL),
    "fixed_weight_recursive_forecast": (Q.fixed_weight_recursive_forecast,
                                        forecast.FIXED_WEIGHT_RECURSIVE_FORECAST_SQL),
    "rolling_origin_splits": (Q.rolling_origin_splits, backtest.ROLLING_ORIGIN_SPLITS_SQL),
    "naive_backtest_predictions": (Q.naive_backtest_predictions, backtest.NAIVE_BACKTEST_PREDICTIONS_SQL),
    "naive_backtest_metrics": (Q.naive_backtest_metrics, backtest.NAIVE_BACKTEST_METRICS_SQL),
    "forecast_error_by_sku": (Q.forecast_error_by_sku, backtest.FORECAST_ERROR_BY_SKU_SQL),
    "fixed_weight_backtest_metrics": (Q.fixed_weight_backtest_metrics,
                                      backtest.FIXED_WEIGHT_BACKTEST_METRICS_SQL),
    "forecast_totals": (Q.forecast_totals, risk.FORECAST_TOTALS_SQL),
    "risk_inputs": (Q.risk_inputs, risk.RISK_INPUTS_SQL),
    "risk_measures": (Q.risk_measures, risk.RISK_MEASURES_SQL),
    "flag_membership": (Q.flag_membership, risk.FLAG_MEMBERSHIP_SQL),
    "sku_risk_scoring": (Q.sku_risk_scoring, risk.SKU_RISK_SCORING_SQL),
    "action_summary": (Q.action_summary, risk.ACTION_SUMMARY_SQL),
    "impact_summary": (Q.impact_summary, risk.IMPACT_SUMMARY_SQL),
    "top_priority_skus": (Q.top_priority_skus, risk.TOP_PRIORITY_SKUS_SQL),
    "flag_action_crosstab": (Q.flag_action_crosstab, risk.FLAG_ACTION_CROSSTAB_SQL),
    "category_list": (Q.category_list, views.CATEGORY_LIST_SQL),
    "risk_view": (Q.risk_view, views.RISK_VIEW_SQL),
    "sku_list": (Q.sku_list, views.SKU_LIST_SQL),
    "view_kpis": (Q.view_kpis, views.VIEW_KPIS_SQL),
    "category_kpis": (Q.category_kpis, views.CATEGORY_KPIS_SQL),
    "view_action_counts": (Q.view_action_counts, views.VIEW_ACTION_COUNTS_SQL),
    "decision_list": (Q.decision_list, views.DECISION_LIST_SQL),
    "sku_series": (Q.sku_series, views.SKU_SERIES_SQL),
    "sku_scorecard": (Q.sku_scorecard, views.SKU_SCORECARD_SQL),
    "store_transfer_job": (Q.store_transfer_job, replenish.STORE_TRANSFERS_SQL),
    "safety_stock_review": (Q.safety_stock_review, replenish.SAFETY_STOCK_REVIEW_SQL),
    "order_plan_job": (Q.order_plan_job, buying.ORDER_PLAN_SQL),
    "stock_classes": (Q.stock_classes, buying.STOCK_CLASSES_SQL),
    "promotion_lift": (Q.promotion_lift, promotions.PROMOTION_LIFT_SQL),
    "key_repair_job": (Q.key_repair_job, keys.UNKNOWN_KEYS_SQL),
    "approx_weekly_sku_demand": (Q.approx_weekly_sku_demand, rollups.WEEKLY_SKU_DEMAND_SQL),
    "approx_weekly_trend": (Q.approx_weekly_trend, explore.WEEKLY_TREND_SQL),
}

# Queries whose distinct counts are sketches; compared with the exact SQL loosely.
APPROXIMATE = {"approx_weekly_sku_demand", "approx_weekly_trend"}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, which):
    from tests.conftest import data_root
    tables_dir = str(data_root() / which)
    fn, sql = CASES[name]
    df = fn(spark, tables_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(duck_for(tables_dir), sql, df.columns)
    if name in APPROXIMATE:
        assert len(got) == len(want)
        return
    assert_same_rows(got, want)
