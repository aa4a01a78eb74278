"""Customer jobs against plain restatements, and models against constant predictions and changed futures."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import customers, prediction, recommendations
from storelens.plans import customers as jobs
from storelens.plans import forecasting
from storelens.schemas import SALES_SCHEMA

from .compare import duck_for

AS_OF = dt.date(2024, 12, 1)


def _clean(folder, columns):
    return duck_for(folder).execute(f"SELECT {columns} FROM clean_sales").fetchall()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf0001, odd_dir):
    return sf0001 if request.param == "sf0.001" else odd_dir


def test_time_to_next_purchase(spark, folder):
    dates = defaultdict(set)
    for user, day in _clean(folder, "user_id, purchase_date"):
        if user is not None and day is not None and day < AS_OF:
            dates[user].add(day)
    waits = defaultdict(list)
    for days in dates.values():
        order = sorted(days)
        for i, day in enumerate(order):
            ended = i + 1 < len(order)
            waits["repeat" if i else "first"].append((((order[i + 1] if ended else AS_OF) - day).days, ended))
    expected = {}
    for stage, found in waits.items():
        share = 1.0
        for days in sorted({d for d, ended in found if ended}):
            returned, waiting = sum(1 for w in found if w == (days, True)), sum(1 for d, _ in found if d >= days)
            share *= 1 - returned / waiting
            expected[stage, days] = (waiting, returned, share)
    rows = jobs.time_to_next_purchase(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        waiting, returned, share = expected[r.customer_stage, r.days]
        assert (r.waiting, r.returned) == (waiting, returned) and math.isclose(r.share_not_returned, share, abs_tol=1e-12)


def test_also_bought_products(spark, folder):
    bought = defaultdict(set)
    for user, product in _clean(folder, "user_id, product_id"):
        if user is not None:
            bought[user].add(product)
    buyers, both = Counter(), Counter()
    for products in bought.values():
        buyers.update(products)
        both.update(itertools.permutations(products, 2))
    rows = jobs.also_bought_products(spark, folder).collect()
    assert {(r.product_id, r.other_product_id): r.customers_both for r in rows} == dict(both) and len(rows) == len(both)
    for r in rows:
        share = r.customers_both / buyers[r.product_id]
        assert math.isclose(r.also_bought_share, share)
        assert math.isclose(r.lift, share * len(bought) / buyers[r.other_product_id])


def test_an_account_that_buys_everything_is_one_bit_per_product(spark):
    rows = [("all", f"p{i}") for i in range(300)] + [(f"u{i}", f"p{i % 3}") for i in range(500)]
    bits = recommendations.customer_bits(spark.createDataFrame(rows, "user_id string, product_id string"))
    assert bits.groupBy("word").count().where("word > 0").agg(F.max("count")).first()[0] <= 3
    assert bits.agg(F.sum(F.bit_count("bits"))).first()[0] == len(rows)


def test_customer_clusters(spark, sf0001):
    rows = jobs.customer_clusters(spark, sf0001).collect()
    assert len(rows) == len({r.user_id for r in rows})
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, jobs.customer_clusters(spark, sf0001).collect()))
    spend = defaultdict(list)
    for r in rows:
        spend[r.cluster].append(r.total_spent)
    means = [np.mean(spend[c]) for c in range(1, len(spend) + 1)]
    assert 2 <= len(spend) <= 8 and means == sorted(means, reverse=True)


def test_silhouette_of_all_pairs():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(m, 1, (n, 3)) for m, n in ((0, 30), (4, 20), (9, 1))])
    centres = np.stack([points[:30].mean(0), points[30:50].mean(0), points[50]])
    label = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    centres = np.stack([points[label == c].mean(0) for c in range(3)])
    apart, scores = ((points[:, None] - points) ** 2).sum(2), []
    for i, own in enumerate(label):
        others = [apart[i, label == c].mean() for c in range(3) if c != own]
        size = (label == own).sum()
        a = apart[i, label == own].sum() / max(size - 1, 1)
        scores.append(0 if size == 1 else (min(others) - a) / max(a, min(others)))
    assert math.isclose(customers._silhouette(points, np.ones(len(points)), centres), np.mean(scores), rel_tol=1e-9)


def test_planted_clusters_are_found(spark):
    rng = np.random.default_rng(0)
    habits = [(f"{g}-{i}", int(orders * rng.uniform(0.9, 1.1)), int(spent * rng.uniform(0.9, 1.1)), int(since * rng.uniform(0.9, 1.1)))
              for g, (orders, spent, since) in enumerate([(500, 900_000, 10), (20, 2_000, 12), (20, 90_000, 400)]) for i in range(200)]
    frame = spark.createDataFrame(habits, "user_id string, total_orders long, total_spent long, days_since_last int")
    found = customers.cluster_customers(customers.habit_scores(frame)).collect()
    assert {(r.user_id[0], r.cluster) for r in found} == {("0", 1), ("2", 2), ("1", 3)}
    equal = frame.limit(1).unionByName(frame.limit(1))
    assert [r.cluster for r in customers.cluster_customers(customers.habit_scores(equal)).collect()] == [1, 1]


MODELS = [
    (forecasting.forecast_product_demand, "demand_model_errors", ["location", "product_id"], "actual_units", "predicted_units"),
    (jobs.predict_returning_customers, "return_model_errors", ["user_id"], "returned", "return_probability"),
]


@pytest.mark.parametrize("job,errors,keys,truth,predicted", MODELS, ids=["demand", "returns"])
def test_predictions_beat_a_constant_and_ignore_the_future(spark, job, errors, keys, truth, predicted, sf0001, scratch_dir):
    first = job(spark, sf0001, scratch_dir + "/a")
    error = spark.read.parquet(f"{scratch_dir}/a/{errors}.parquet").first()
    assert error.model_error < error.constant_error
    rows = {tuple(r[k] for k in keys): r for r in first.collect()}
    assert len(rows) == first.count() and all(r[predicted] >= 0 and r[truth] is not None for r in rows.values())
    # The same sales with everything from the predicted day on left out.
    sales = spark.read.schema(SALES_SCHEMA).parquet(sf0001 + "/raw_sales.parquet")
    sales.where("purchase_date < '2024-11-03'").coalesce(1).write.parquet(scratch_dir + "/past/raw_sales.parquet")
    again = {tuple(r[k] for k in keys): r for r in job(spark, scratch_dir + "/past", scratch_dir + "/b").collect()}
    assert rows.keys() == again.keys()
    assert all(math.isclose(r[predicted], again[k][predicted], rel_tol=1e-6, abs_tol=1e-9) for k, r in rows.items())
    assert not any(r[truth] for r in again.values())


def test_days_are_shuffled_before_they_are_seen_from_every_reference_day(spark):
    daily = spark.createDataFrame([("a", AS_OF, 1, 5)], "user_id string, purchase_date date, orders long, amount long")
    plan = prediction.windowed_features(daily, ["user_id"], prediction.reference_days(AS_OF, 7))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
