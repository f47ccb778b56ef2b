"""Shared building blocks for running the operators over a folder of input tables.

``RetailInputs`` reads each table once per run and derives the common
intermediate results (clean sales, weekly demand, the coded panel and its
features). The weekly table and the feature panel are cut from their
lineage with a reliable ``checkpoint()`` into the shared folder named by
``spark.checkpoint.dir``: later steps read them several times (scalar
bounds, joins, per-fold fits), and a lost executor then recovers them from
the checkpoint instead of recomputing the cleaning shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.operators import cleaning, panel, rollups
from shelfcast.session import shared_dir
from shelfcast.sources import tables as T


class RetailInputs:
    """Lazily read inputs and derived tables for one run over ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.tables_dir, name)

    def side_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in S.SIDE_TABLES}

    def sales(self, with_loaded_at: bool = False) -> DataFrame:
        return T.load_sales(self.spark, self.tables_dir, with_loaded_at)

    @cached_property
    def sku_master(self) -> DataFrame:
        return self.table(S.SKU_MASTER)

    @cached_property
    def flags(self) -> DataFrame:
        return self.table(S.FLAGS).select("sku_id", "flag", "flagged_on")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table(S.INVENTORY)

    def clean(self, with_loaded_at: bool = False) -> DataFrame:
        return cleaning.clean_sales(self.sales(with_loaded_at))

    @cached_property
    def weekly(self) -> DataFrame:
        return self.checkpointed(rollups.weekly_sku_demand(self.clean()))

    @cached_property
    def weekly_totals(self) -> DataFrame:
        """Weekly units and revenue, for all that reads no distinct counts."""
        return self.checkpointed(rollups.weekly_totals(self.clean()))

    @cached_property
    def stock(self) -> DataFrame:
        return rollups.inventory_by_sku(self.inventory)

    @cached_property
    def coded_panel(self) -> DataFrame:
        return panel.coded_panel(self.weekly_totals, self.sku_master)

    @cached_property
    def features(self) -> DataFrame:
        return self.checkpointed(panel.feature_panel(self.coded_panel))

    @cached_property
    def training(self) -> DataFrame:
        return panel.training_frame(self.features)

    @cached_property
    def latest_week(self):
        return self.weekly_totals.agg(F.max("week_start")).first()[0]

    @cached_property
    def num_categories(self) -> int:
        return self.sku_master.select("category").filter(F.col("category").isNotNull()) \
            .distinct().count()

    def checkpointed(self, df: DataFrame) -> DataFrame:
        shared_dir(self.spark)
        return df.checkpoint(eager=True)
