"""Features, global numbering, the seeded split and the boosted-tree model."""

import math
from functools import partial

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from storelens.operators import features as feats
from storelens.operators import model as trees
from storelens.plans import modeling

from storelens.plans.modeling_sql import NUMBER_FEATURE_ROWS_SQL, SALES_FEATURES_SQL

from .compare import assert_same_rows, duck_for




def test_features_match_reference_sql(spark, sf001):
    assert_same_rows(modeling.sales_features(spark, sf001), duck_for(sf001), SALES_FEATURES_SQL)


def test_numbering_matches_a_global_sort(spark, odd_dir):
    con = duck_for(odd_dir)
    want = con.execute(NUMBER_FEATURE_ROWS_SQL).fetchall()
    got = modeling.number_feature_rows(spark, odd_dir)
    by_num = {r.row_num: (r.product_id, r.location, r.product_name) for r in got.collect()}
    assert sorted(by_num) == list(range(1, len(want) + 1))
    for row in want:
        assert by_num[row[-1]] == (row[1], row[0], row[2])


@pytest.mark.parametrize("n", [1, 50, 547, 2000])
def test_permutation_is_a_repeatable_permutation(spark, n):
    first = {r.num: r.random_order for r in feats.permutation_of_range(spark, n).collect()}
    again = feats.seeded_permutation(
        spark.range(1, n + 1, numPartitions=7).withColumnRenamed("id", "num").repartition(3), 42
    )
    assert sorted(first) == list(range(1, n + 1))
    assert sorted(first.values()) == list(range(1, n + 1))
    assert {r.num: r.random_order for r in again.collect()} == first
    other_seed = {r.num: r.random_order for r in feats.permutation_of_range(spark, n, seed=7).collect()}
    if n > 10:
        assert other_seed != first


@pytest.mark.parametrize("n,train", [(50, 35), (547, 382)])
def test_split_sizes_are_exact(spark, n, train):
    numbered = spark.range(1, n + 1).select(F.col("id").alias("row_num"))
    split = feats.train_test_split(numbered, feats.permutation_of_range(spark, n), 70)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": train, "test": n - train}


def test_evaluation_formulas(spark):
    class Fixed:
        """A stand-in model predicting fixed values, to check the metric formulas."""

        def transform(self, df):
            return df.withColumn("prediction", F.col("p")).withColumn("features", F.lit(None))

    cols = {c: 1 for c in feats.FEATURE_COLUMNS}
    rows = [Row(**cols, daily_sales_rate=float(y), p=float(p)) for y, p in [(1, 1), (2, 2), (3, 4)]]
    got = trees.evaluate_model(Fixed(), spark.createDataFrame(rows)).first()
    assert got.mae == pytest.approx(1 / 3)
    assert got.rmse == pytest.approx(math.sqrt(1 / 3))
    assert got.r2_score == pytest.approx(0.5)
    flat = [Row(**cols, daily_sales_rate=2.0, p=float(p)) for p in (1, 2, 3)]
    assert trees.evaluate_model(Fixed(), spark.createDataFrame(flat)).first().r2_score is None


def test_model_beats_the_mean_and_ranks_consistently(spark, sf0001):
    features = modeling.sales_features(spark, sf0001)
    numbered = feats.number_feature_rows(features)
    split = feats.train_test_split(numbered, feats.seeded_permutation(numbered.select(F.col("row_num").alias("num"))))
    train = split.filter("split = 'train'").cache()
    model = trees.train_sales_model(train, max_iter=20)
    metrics = trees.evaluate_model(model, train).first()
    assert metrics.r2_score > 0 and metrics.rmse >= metrics.mae >= 0
    top = trees.predict_top_products(model, features, "ALL", 10).collect()
    scores = [r.predicted_sales for r in top]
    assert len(top) == 10 and scores == sorted(scores, reverse=True)
    all_scores = sorted((r.predicted_sales for r in trees.score(model, features).collect()), reverse=True)
    assert scores == all_scores[:10]
    again = trees.train_sales_model(train, max_iter=20)
    assert [r.predicted_sales for r in trees.predict_top_products(again, features, "ALL", 10).collect()] == scores


def test_ranking_job_writes_its_tables_and_reuses_the_model(spark, sf001, scratch_dir, monkeypatch):
    few_trees = partial(trees.train_or_reuse, max_iter=2)
    monkeypatch.setattr(modeling.trees, "train_or_reuse", few_trees)
    top = modeling.train_and_rank_products(spark, sf001, scratch_dir, location="Brightwater", n=3).collect()
    assert 0 < len(top) <= 3 and {r.location for r in top} == {"Brightwater"}
    assert [r.predicted_sales for r in top] == sorted((r.predicted_sales for r in top), reverse=True)
    table = {name: spark.read.parquet(f"{scratch_dir}/{name}.parquet") for name in ("sales_features", "train_data", "test_data", "model_metrics", "top_products")}
    assert table["train_data"].count() + table["test_data"].count() == table["sales_features"].count()
    assert [tuple(r) for r in table["top_products"].collect()] == [tuple(r) for r in top]

    metrics = table["model_metrics"].first()
    scored = trees.score(few_trees(table["train_data"], scratch_dir), trees.labelled(table["test_data"])).collect()
    errors = [r[trees.LABEL_COLUMN] - r.predicted_sales for r in scored]
    assert metrics.mae == pytest.approx(sum(map(abs, errors)) / len(errors))

    def refuse(*args):
        raise AssertionError("the stored model should have been loaded")

    monkeypatch.setattr(trees, "train_sales_model", refuse)
    assert few_trees(table["train_data"], scratch_dir).stages
