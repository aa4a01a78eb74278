"""Models of coming sales and returning customers, learnt from rolling date windows.

Sales are first summed per key and day. Seen from a reference day, every key has
features from the days before it (``WINDOWS``) and a label from the
``HORIZON`` days that start with it. Earlier reference days, one horizon apart,
give the training examples, so their labels end before the day predicted from,
and nothing later can change a prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.model import ROWS_PER_TRAINING_PARTITION
from storelens.session import fresh_dir
from storelens.sources.tables import materialize

HORIZON = 28
WINDOWS = (7, 28, 84, 364)
TRAINING_PERIODS = 6
_LONGEST = 730  # days; older dates all count as this far away
_DAYS_PER_PARTITION = 200_000


def reference_days(first: dt.date, periods: int) -> list[dt.date]:
    """``first`` and the days one, two, ... horizons before it."""
    return [first - dt.timedelta(days=HORIZON * i) for i in range(periods)]


def windowed_features(daily: DataFrame, keys: list[str], days: list[dt.date]) -> DataFrame:
    """(keys, day, features, upcoming) for every key with a sale before the reference day.

    ``daily`` is a stored table with ``purchase_date``, ``orders`` and
    ``amount`` per key and day. Both are summed over each window before the
    reference day, and over the four weeks that it starts, seen one year
    earlier; ``upcoming`` is the amount of the horizon and ``returns`` whether
    it has an order. Days are shuffled by key first and seen from every
    reference day only then, so each travels once.
    """
    age = F.datediff("day", "purchase_date")

    def within(first: int, last: int, value: str) -> Column:
        return F.sum(F.when(age.between(first, last), F.col(value)).otherwise(0)).cast("double")

    ahead = age.between(1 - HORIZON, 0)
    windows = {f"{name}_{w}": within(1, w, name) for w in WINDOWS for name in ("orders", "amount")}
    partitions = max(1, -(-daily.count() // _DAYS_PER_PARTITION))
    by_key = daily.repartition(partitions, *keys)
    grouped = by_key.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days]))).groupBy(*keys, "day")
    seen = grouped.agg(
        *[value.alias(name) for name, value in windows.items()],
        within(365 - HORIZON, 364, "amount").alias("amount_year_ago"),
        F.min(F.when(age > 0, F.least(age, F.lit(_LONGEST)))).cast("double").alias("days_since_last"),
        F.max(F.least(age, F.lit(_LONGEST))).cast("double").alias("days_since_first"),
        F.coalesce(F.sum(F.when(ahead, F.col("amount"))), F.lit(0)).cast("bigint").alias("upcoming"),
        F.coalesce(F.max(ahead), F.lit(False)).alias("returns"),
    )
    return seen.where(F.col("days_since_last").isNotNull())


def _feature_columns() -> list[str]:
    return [f"{name}_{w}" for w in WINDOWS for name in ("orders", "amount")] + ["amount_year_ago", "days_since_last", "days_since_first"]


def _assembled(examples: DataFrame) -> DataFrame:
    """Features on a log scale, where doubling counts alike for small and large keys; negative sums count as none."""
    logs = {c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in _feature_columns()}
    return examples.withColumns(logs)


def _fit(examples: DataFrame, label: Column, learner: GBTRegressor | LogisticRegression) -> PipelineModel:
    """Fit on stored rows: a fit reads them several times, and would shuffle and sort them each time."""
    rows = examples.select(*_feature_columns(), label.cast("double").alias("label"))
    partitions = max(1, -(-rows.count() // ROWS_PER_TRAINING_PARTITION))
    # Equal rows give equal models only in equal order, as sums of fractions depend on it.
    in_order = rows.repartition(partitions, *rows.columns).sortWithinPartitions(*rows.columns)
    assembler = VectorAssembler(inputCols=_feature_columns(), outputCol="features")
    stored = materialize(in_order, fresh_dir(examples.sparkSession, "training"), "training_rows")
    return Pipeline(stages=[assembler, learner]).fit(_assembled(stored))


def train_demand_model(examples: DataFrame, trees: int = 20, depth: int = 5, seed: int = 42) -> PipelineModel:
    """Boosted trees for the upcoming amount, on a log scale."""
    learner = GBTRegressor(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed)
    return _fit(examples, F.log1p(F.greatest(F.col("upcoming"), F.lit(0))), learner)


def predict_demand(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``examples`` with ``predicted``, never negative."""
    scored = model.transform(_assembled(examples))
    return scored.withColumn("predicted", F.greatest(F.expm1("prediction"), F.lit(0.0)))


def train_return_model(examples: DataFrame) -> PipelineModel:
    """Logistic regression for an order within the horizon."""
    return _fit(examples, F.col("returns"), LogisticRegression(regParam=0.001, maxIter=50))


def predict_returns(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``examples`` with ``predicted``, the probability of an order within the horizon."""
    scored = model.transform(_assembled(examples))
    return scored.withColumn("predicted", vector_to_array("probability")[1])
