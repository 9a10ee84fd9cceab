"""Predict which rides approvers will contest, so that high-risk rides can be reviewed first.

All features are binary flags or coarse buckets. Spark aggregates rides to a count per feature and label combination (a
few hundred at most), and the logistic regression trains on these weighted rows instead of on individual rides.
"""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.models.evaluation import Evaluation
from spendmart.models.ride_features import build_ride_features, split_by_cutoff
from spendmart.operators.ranking import exact_percentiles
from spendmart.session import create_small_df
from spendmart.storage.scratch import Workspace, checkpoint
from spendmart.storage.warehouse import Table, Warehouse

# A ride counts as overpriced above this multiple of the median unit price.
OVERPRICED_FACTOR = 1.6
REGULARISATION = 0.001

OBJECTION_MODEL = Table(
    "objection_model",
    "usual_price double, intercept double, weights map<string, double>",
)
SCORED_RIDES = Table(
    "scored_rides",
    "base_origem string, qru_corrida bigint, started_at timestamp_ntz, contested boolean, score double",
)


def fit_objection_model(rides: DataFrame) -> DataFrame:
    """Fit a logistic regression and return it as a single `OBJECTION_MODEL` row.

    If either class is missing, falls back to fixed coefficients that use only `address_differs`.
    """
    log_prices = rides.select(
        "base_origem", F.round(F.log("unit_price"), 2).alias("log_price")
    )
    medians = exact_percentiles(
        log_prices, ["base_origem"], "log_price", {"median": 50}
    )
    median_price = medians.agg(
        F.exp(F.percentile("median", 0.5, F.col("observations")))
    ).first()[0]

    features = _build_features(median_price)
    grouped = rides.groupBy(
        F.array(*features.values()).alias("case"),
        F.col("contested").cast("double").alias("label"),
    )
    # The aggregate is small; a single sorted partition fixes the floating-point summation order for a reproducible fit.
    grouped = checkpoint(
        grouped.count().coalesce(1).sortWithinPartitions("case", "label")
    )
    intercept = -2.0
    weights = {"address_differs": 1.0}
    if {row.label for row in grouped.select("label").collect()} == {0, 1}:
        estimator = LogisticRegression(weightCol="count", regParam=REGULARISATION)
        model = estimator.fit(grouped.withColumn("features", array_to_vector("case")))
        intercept = model.intercept
        weights = dict(
            zip(features, model.coefficients.toArray().tolist(), strict=True)
        )
    return create_small_df(
        rides.sparkSession,
        [(median_price, intercept, weights)],
        OBJECTION_MODEL.columns,
    )


def score_rides(rides: DataFrame, model: DataFrame) -> DataFrame:
    """Add `score`, the predicted probability that a ride is contested."""
    median_price, intercept, weights = model.first()
    terms = (
        value * weights.get(name, 0.0)
        for name, value in _build_features(median_price).items()
    )
    return rides.withColumn("score", 1 / (1 + F.exp(-sum(terms, F.lit(intercept)))))


def compute_roc_auc(rides: DataFrame, score_col: str) -> float | None:
    """Compute ROC AUC with `contested` as the label. `score_col` must have low cardinality."""
    contested = F.col("contested")
    counts_by_score = (
        rides.groupBy(score_col)
        .agg(F.count_if(contested), F.count_if(~contested))
        .collect()
    )
    u_statistic = positives = negatives = 0
    for _, positive_count, negative_count in sorted(counts_by_score):
        u_statistic += positive_count * (negatives + negative_count / 2)
        positives = positives + positive_count
        negatives = negatives + negative_count
    return u_statistic / (positives * negatives) if positives and negatives else None


def train_and_evaluate_objection_model(
    raw_rides: DataFrame, warehouse: Warehouse, cutoff: datetime.date
) -> Evaluation:
    """Fit and save the model on rides before `cutoff`, then evaluate the saved model on the remaining rides.

    The baseline predicts that a ride is contested if its actual destination differs from the requested one.
    """
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        train_df, test_df = split_by_cutoff(
            workspace.stage(build_ride_features(raw_rides)), cutoff
        )
        transaction.replace(OBJECTION_MODEL, fit_objection_model(train_df))
        scored = score_rides(test_df, transaction.read(OBJECTION_MODEL))
        transaction.replace(SCORED_RIDES, scored)
        auc_scores = (
            compute_roc_auc(scored, score_col)
            for score_col in ("score", "address_differs")
        )
        return Evaluation("area under the ROC curve", *auc_scores).record(
            transaction, SCORED_RIDES
        )


def _build_features(median_price: float | None) -> dict[str, Column]:
    is_overpriced = (
        F.col("unit_price") > F.lit(median_price).cast("double") * OVERPRICED_FACTOR
    )
    features = {
        "address_differs": F.col("address_differs"),
        "went_elsewhere": F.col("address_differs") & ~F.col("address_unknown"),
        "off_hours": F.col("off_hours"),
        "overpriced": F.coalesce(is_overpriced, F.lit(False)),
        "length_band": F.least(F.floor(F.col("distance") / 5), F.lit(8)),
    }
    return {name: value.cast("double") for name, value in features.items()}
