"""Predict the probability that a page export fails, using features available at planning time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.model import Stage, Status
from tidelake.operators.frames import union_by_name
from tidelake.operators.joins import join_lookup
from tidelake.plans.manifest import is_at_stage
from tidelake.workspace import materialize

_PLAN_TIME_COLUMNS = (
    "start_time",
    "batch_id",
    "source_table",
    "batch_offset",
    "job_records_count",
)

# All features are categorical and the hasher ignores nulls, so no rows are dropped.
_FEATURES = {
    "source_feature": "batch_id",
    "table_feature": "source_table",
    "hour_feature": "hour(start_time)",
    "depth_feature": "floor(log(8, batch_offset + 1d))",
    "size_feature": "floor(log(4, job_records_count + 1d))",
}
_NUM_HASHED_FEATURES = 2**14

# Precision of the Gaussian (L2) prior on each weight. Shrinks rare categories toward the average.
_PRIOR_PRECISION = 4.0


def finished_pages(statistics: DataFrame, runs: DataFrame) -> DataFrame:
    """Return completed and failed pages with a `failed` label and their run's `start_time`."""
    is_finished = is_at_stage(Stage.EXPORT) & F.col("status").isin(
        Status.COMPLETED, Status.FAILED
    )
    pages = statistics.filter(is_finished).withColumn(
        "failed", F.col("status") == Status.FAILED
    )
    with_start_time = join_lookup(
        pages, runs.selectExpr("id AS process_id", "start_time"), ["process_id"]
    )
    return with_start_time.select("id", "failed", *_PLAN_TIME_COLUMNS)


def train(pages: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on finished pages and save it to `model_path`, which must not exist.

    Pages with identical features and label are aggregated into one weighted example, so the cost
    per iteration doesn't grow with history.
    """
    # One featureless pseudo-example per class keeps the odds finite, even without any history.
    pseudo_examples = pages.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS failed"
    )
    examples = materialize(
        _add_categorical_features(union_by_name([pages, pseudo_examples]))
        .groupBy(*_FEATURES, F.col("failed").cast("double").alias("label"))
        .agg(F.count("*").alias("pages"))
    )
    (page_count,) = examples.agg(F.sum("pages")).first()
    regression = LogisticRegression(
        weightCol="pages",
        regParam=_PRIOR_PRECISION / page_count,
        standardization=False,
        maxIter=30,
    )
    regression.fit(_hash_features(examples)).save(model_path)


def score(pages: DataFrame, model_path: str) -> DataFrame:
    """Add each page's failure probability as `risk`, using the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(_add_categorical_features(pages))
    )
    # Round off floating-point noise caused by the order in which task gradients are summed.
    risk = F.round(vector_to_array("probability")[1], 6)
    return scored.select(*pages.columns, risk.alias("risk"))


def _add_categorical_features(pages: DataFrame) -> DataFrame:
    return pages.withColumns(
        {name: F.expr(f"string({expr})") for name, expr in _FEATURES.items()}
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)
