"""Boosted-tree model of the daily sales rate, with ranking and evaluation.

Training uses Spark ML's distributed gradient-boosted trees; scoring is a
``transform`` on executors, so neither step gathers the feature table into
one process.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.features import FEATURE_COLUMNS, LABEL_COLUMN

# Model settings: 200 trees of depth 5, learning rate 0.1, seed 42. Requiring
# two rows per child is Spark's nearest setting to "five rows to split".
TREES = 200
DEPTH = 5
LEARNING_RATE = 0.1
MIN_ROWS_PER_CHILD = 2
SEED = 42
ALL_LOCATIONS = "ALL"
# Training rows per partition. Tree learning runs several small jobs per
# tree, so a tiny training set spread over many partitions pays task
# overhead on every level; a large one still gets one task per slice.
ROWS_PER_TRAINING_PARTITION = 500_000


def complete_features(df: DataFrame) -> DataFrame:
    """Rows whose five features are all present."""
    cond = None
    for c in FEATURE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def labelled(df: DataFrame) -> DataFrame:
    """Rows with all features and the label present."""
    return complete_features(df).filter(F.col(LABEL_COLUMN).isNotNull())


def train_sales_model(train: DataFrame, max_iter: int = TREES, max_depth: int = DEPTH, seed: int = SEED) -> PipelineModel:
    """Fit the boosted trees on the complete, labelled training rows."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    trees = GBTRegressor(
        featuresCol="features",
        labelCol=LABEL_COLUMN,
        predictionCol="prediction",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=LEARNING_RATE,
        minInstancesPerNode=MIN_ROWS_PER_CHILD,
        seed=seed,
    )
    rows = labelled(train).select(*FEATURE_COLUMNS, F.col(LABEL_COLUMN).cast("double").alias(LABEL_COLUMN))
    partitions = max(1, -(-rows.count() // ROWS_PER_TRAINING_PARTITION))
    return Pipeline(stages=[assembler, trees]).fit(rows.repartition(partitions))


def training_signature(train: DataFrame) -> str:
    """A digest of the labelled training rows, independent of row order.

    Equal digests mean the same multiset of rows (up to hash collisions), so
    a model fitted on them can be reused instead of fitted again.
    """
    rows = labelled(train).select(*FEATURE_COLUMNS, LABEL_COLUMN)
    h = F.xxhash64(*rows.columns)
    digest = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(h).alias("x"),
        F.sum(F.pmod(h, F.lit(2147483647))).alias("s"),
    ).first()
    return f"{digest.n}-{digest.x & 0xFFFFFFFFFFFFFFFF:016x}-{digest.s or 0}"


def train_or_reuse(train: DataFrame, model_root: str, max_iter: int = TREES, max_depth: int = DEPTH, seed: int = SEED) -> PipelineModel:
    """Load the model fitted on exactly these rows and settings, or fit and store it.

    A mark written after the model tells a whole one from one whose job was
    stopped while it was being stored; that one is fitted again.
    """
    spark = train.sparkSession
    path = f"{model_root.rstrip('/')}/sales-{training_signature(train)}-{max_iter}-{max_depth}-{seed}"
    try:
        spark.read.parquet(f"{path}/stored")
    except AnalysisException:
        model = train_sales_model(train, max_iter, max_depth, seed)
        model.write().overwrite().save(path)
        spark.range(1).write.parquet(f"{path}/stored")
        return model
    return PipelineModel.load(path)


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The trained trees' importance of each feature."""
    weights = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(
        list(zip(FEATURE_COLUMNS, [float(w) for w in weights])), "feature string, importance double"
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Feature rows with complete features and their ``predicted_sales``."""
    scored = model.transform(complete_features(features))
    return scored.withColumn("predicted_sales", F.col("prediction")).drop("features", "prediction")


def predict_top_products(model: PipelineModel, features: DataFrame, location: str = ALL_LOCATIONS, n: int = 10) -> DataFrame:
    """The ``n`` feature rows with the highest predicted daily sales.

    ``location`` 'ALL' scores every location; otherwise only rows of exactly
    that location. Ties go to the smaller product id, then location.
    """
    rows = features if location == ALL_LOCATIONS else features.filter(F.col("location") == F.lit(location))
    return (
        score(model, rows)
        .select("location", "product_id", "product_name", "predicted_sales")
        .orderBy(F.desc("predicted_sales"), F.asc_nulls_last("product_id"), F.asc_nulls_last("location"))
        .limit(n)
    )


def evaluate_model(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: mean absolute error, root mean squared error and R squared on test rows."""
    scored = score(model, labelled(test))
    err = F.col(LABEL_COLUMN) - F.col("predicted_sales")
    stats = scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(LABEL_COLUMN) * F.count(F.lit(1))).alias("sst"),
    )
    return stats.select(
        "mae",
        "rmse",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.nullif(F.col("sst"), F.lit(0.0)))).alias("r2_score"),
    )
