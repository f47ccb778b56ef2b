"""One pooled gradient-boosted tree demand model for all SKUs.

The model is fitted with absolute-error loss on every SKU's training rows.
The label is fitted relative to the SKU's own scale: the target is
``units / (roll52 + 1)`` and each row weighs ``roll52 + 1``, rounded up.
The weighted absolute error of the scaled target is close to the plain
absolute error in units, so the objective is still the pooled L1 loss,
while small and large SKUs share their trees. Predictions are scaled back
before they are clipped and fed to the next step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas as S
from shelfcast.operators.boosting import Trees, fit_trees
from shelfcast.operators.forecast import Scorer

NUMERIC_FEATURES = tuple(f for f in S.FEATURES if f != "category_code")

# Learner settings: absolute-error loss, 350 trees, learning rate 0.05,
# depth 4 (at most 16 leaves, within a 31-leaf budget), 90% of features
# per tree, seed 42, at least 20 rows per leaf.
GBT_PARAMS = {
    "maxIter": 350,
    "stepSize": 0.05,
    "maxDepth": 4,
    "featureShare": 0.9,
    "minInstancesPerNode": 20,
    "maxBins": 64,
    "seed": 42,
}

# A fit is split by SKU into shares of about so many rows, up to MOST_SHARES:
# a forecast asks the trees of every share, so with more of them its cost
# would grow with the square of the number of SKUs.
SHARE_ROWS = 500_000
MOST_SHARES = 6


@dataclass
class DemandModel:
    """A fitted pooled model and the number of rows it was fitted on."""

    shares: list[Trees]
    training_rows: int

    def scorer(self) -> Scorer:
        shares = self.shares

        @F.pandas_udf("double")
        def relative(rows: pd.DataFrame) -> pd.Series:
            columns = [rows[c].to_numpy(np.float32) for c in rows]
            return pd.Series(sum(trees.predict(columns) for trees in shares) / len(shares))

        # Marked so that Spark keeps its result: a deterministic one is computed
        # anew wherever a later step of the recursion reads the prediction.
        relative = relative.asNondeterministic()

        def score(df: DataFrame) -> DataFrame:
            return df.withColumn("prediction", relative(F.struct(*_features())) * (F.col("roll52") + 1.0))
        return score

    def importances(self) -> list[tuple[str, float]]:
        gain = sum(trees.gain for trees in self.shares)
        return list(zip((*NUMERIC_FEATURES, "category_code"), map(float, gain / max(gain.sum(), 1e-9))))


def _features() -> list[Column]:
    """The features in the order of a fit; the category, -1 if missing, counts from 0."""
    return [F.col(c).cast("float") for c in NUMERIC_FEATURES] + [(F.col("category_code") + 1).cast("float").alias("category")]


def fit_demand_model(training: DataFrame, num_categories: int, params: dict | None = None) -> DemandModel:
    """Fit the pooled model on training rows (all twelve features and units_sold).

    Fails when there are no training rows.
    """
    rows = training.count()
    if rows == 0:
        raise ValueError("no training rows: the cutoff leaves no week with a full year of history")
    # The shares follow from the training rows alone, however the input is split.
    shares = min(1 + rows // SHARE_ROWS, MOST_SHARES)
    scale = F.col("roll52") + 1.0
    data = training.repartition(shares, "sku_id").select(
        *_features(), (F.col("units_sold") / scale).alias("target"), F.ceil(scale).cast("double").alias("weight"))
    return DemandModel(fit_trees(data, int(num_categories) + 1, GBT_PARAMS | (params or {})), int(rows))
