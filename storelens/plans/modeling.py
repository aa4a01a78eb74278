"""Sales model jobs: features, numbering, seeded split, training, ranking, evaluation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import features as feats
from storelens.operators import model as trees
from storelens.plans.reports import REPORT_DATE
from storelens.session import fresh_dir, shared_dir
from storelens.sources.tables import materialize, scan_sales

SEED = 42
TRAIN_PCT = 70
# The location the saved ranking view shows, and its list length.
RANKING_LOCATION = "Harrowmere"
RANKING_SIZE = 5
TOP_OVERALL = 10

_RAW_COLUMNS = feats.FEATURE_KEYS + ["quantity", "purchase_date"]


def sales_features(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per location and product: the five features and the label."""
    return feats.sales_features(scan_sales(spark, data_dir, _RAW_COLUMNS), as_of)


def number_feature_rows(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Feature rows with their global row number."""
    return feats.number_feature_rows(sales_features(spark, data_dir, as_of))


def seeded_permutation(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The seeded shuffle of 1..n, n being the number of feature rows."""
    return feats.permutation_of_range(spark, sales_features(spark, data_dir, as_of).count(), SEED)


def _split_tables(spark: SparkSession, data_dir: str, out_dir: str, as_of) -> dict[str, DataFrame]:
    """Write features, numbered features, permutation, and the train and test tables."""
    features = materialize(sales_features(spark, data_dir, as_of), out_dir, "sales_features")
    numbered = materialize(feats.number_feature_rows(features), out_dir, "numbered_features")
    permutation = materialize(
        feats.seeded_permutation(numbered.select(F.col("row_num").alias("num")), SEED), out_dir, "permutation"
    )
    split = feats.train_test_split(numbered, permutation, TRAIN_PCT)
    train = materialize(split.filter(F.col("split") == "train"), out_dir, "train_data")
    test = materialize(split.filter(F.col("split") == "test"), out_dir, "test_data")
    return {"features": features, "numbered": numbered, "train": train, "test": test}


def train_test_split(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Numbered feature rows with their split; the train and test tables are written."""
    tables = _split_tables(spark, data_dir, out_dir or fresh_dir(spark, "model"), as_of)
    return tables["train"].unionByName(tables["test"])


def _trained(spark: SparkSession, data_dir: str, as_of) -> tuple[PipelineModel, dict[str, DataFrame]]:
    """The split tables and a model fitted on the train split.

    Models are stored in the shared folder under a digest of their training
    rows, so jobs that need the same model fit it once.
    """
    tables = _split_tables(spark, data_dir, fresh_dir(spark, "model"), as_of)
    model = trees.train_or_reuse(tables["train"], f"{shared_dir(spark)}/models")
    return model, tables


def train_sales_model(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Train the boosted trees on the train split; returns each feature's importance."""
    model, _ = _trained(spark, data_dir, as_of)
    return trees.feature_importances(spark, model)


def predict_top_products(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The ten feature rows of all locations with the highest predicted daily sales."""
    model, tables = _trained(spark, data_dir, as_of)
    return trees.predict_top_products(model, tables["features"], trees.ALL_LOCATIONS, TOP_OVERALL)


def evaluate_sales_model(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Mean absolute error, root mean squared error and R squared on the test split."""
    model, tables = _trained(spark, data_dir, as_of)
    return trees.evaluate_model(model, tables["test"])


def train_and_rank_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of=REPORT_DATE,
    location: str = RANKING_LOCATION,
    n: int = RANKING_SIZE,
) -> DataFrame:
    """The whole model job: tables, one training, metrics, and the top products of one location."""
    out_dir = out_dir or fresh_dir(spark, "model")
    tables = _split_tables(spark, data_dir, out_dir, as_of)
    model = trees.train_or_reuse(tables["train"], f"{shared_dir(spark)}/models")
    model.write().overwrite().save(f"{out_dir}/sales_model")
    materialize(trees.evaluate_model(model, tables["test"]), out_dir, "model_metrics")
    ranking = trees.predict_top_products(model, tables["features"], location, n)
    return materialize(ranking, out_dir, "top_products")
