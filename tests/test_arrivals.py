"""Streams that watch arrivals, against plain restatements, in one run and with stops between files."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.operators.cleaning import clean_sales
from storelens.schemas import SALES_COLUMNS
from storelens.streaming import final_days

QUIET = dt.timedelta(hours=72)


def _expected_silences(rows):
    arrivals, latest = defaultdict(set), max(r.loaded_at for r in rows)
    for r in rows:
        if r.location:
            arrivals[r.location].add(r.loaded_at)
    found = set()
    for location, times in arrivals.items():
        order = [*sorted(times), None]
        found |= {(location, a, b) for a, b in zip(order, order[1:]) if (b or latest) - a > QUIET}
    return found


def _expected_days(rows):
    def arrived(r):
        return r.loaded_at.date()

    latest = max(map(arrived, rows))
    days, aside = defaultdict(lambda: [0, None]), 0
    for r in rows:
        if r.product_id is None:
            continue
        if r.purchase_date is None or (arrived(r) - r.purchase_date).days > 7:
            aside += 1
        elif (latest - r.purchase_date).days > 7:
            day = days[(r.purchase_date, r.location)]
            day[0] += 1
            if r.total_price is not None:
                day[1] = (day[1] or 0) + r.total_price
    return {(*key, *value) for key, value in days.items()}, aside


def _cleaned(frame):
    """All rows with cleaned values; cleaning would drop those without a product, so these get one for a moment."""
    known = frame.withColumn("had", F.col("product_id").isNotNull()).withColumn("product_id", F.coalesce("product_id", F.lit("-")))
    clean = clean_sales(known, "2024-12-01", keep=["loaded_at", "had"])
    return clean.withColumn("product_id", F.when(F.col("had"), F.col("product_id"))).collect()


def _check(spark, rows, silent, days, out):
    found = [tuple(r) for r in silent.collect()]
    assert len(found) == len(set(found)) and set(found) == _expected_silences(rows)
    alerts = [tuple(r) for r in spark.read.parquet(out + "/silence/silence_alerts.parquet").select("location", "silent_since").collect()]
    assert len(alerts) == len(set(alerts)) and set(alerts) >= {f[:2] for f in found}
    expected, aside = _expected_days(rows)
    published = [tuple(r) for r in days.collect()]
    assert len(published) == len(expected) and set(published) == expected
    assert spark.read.parquet(out + "/days/set_aside_rows.parquet").count() == aside


def _arrivals(spark, rows):
    """Made-up sales: (location, day bought, day and hour of arrival)."""
    start = dt.datetime(2024, 7, 1)
    frame = spark.createDataFrame(
        [(town, None if day is None else (start + dt.timedelta(days=day)).date(), start + dt.timedelta(hours=hours)) for town, day, hours in rows],
        "location string, purchase_date date, loaded_at timestamp",
    )
    given = {"location", "purchase_date"}
    typed = {c: F.lit(2 if c in ("unit_price", "quantity", "total_price", "indexid") else "x") for c in SALES_COLUMNS if c not in given}
    typed["stock_date"] = F.lit(None).cast("date")
    typed |= {c: typed[c].cast("bigint") for c in ("unit_price", "quantity", "total_price", "indexid")}
    return frame.withColumns(typed | {"file_name": F.lit("f")}).select(*SALES_COLUMNS, "file_name", "loaded_at")


def test_rows_read_after_their_day_was_published_are_set_aside(spark, scratch_dir):
    folder = scratch_dir + "/in"
    for step in ([("Aton", 0, 20), ("Aton", 20, 490)], [("Aton", 0, 21)]):
        _arrivals(spark, step).write.mode("append").parquet(folder + "/sales_loaded_rows.parquet")
        days = final_days.publish_final_days(spark, folder, scratch_dir + "/days", scratch_dir + "/cp")
        assert [r.total_orders for r in days.collect()] == [1]
    assert spark.read.parquet(scratch_dir + "/days/set_aside_rows.parquet").count() == 1
