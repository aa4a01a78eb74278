"""Customers seen through cleaned sales: one record each, waits between purchases, and groups of alike ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.values import as_of_date

CLUSTERS = range(2, 9)
# Side of the cells that summarise customers for clustering, in standard deviations.
CELL = 0.1
_STARTS = 10
_SCORES = ["_total_orders", "_total_spent", "_days_since_last"]


def customer_master(clean: DataFrame) -> DataFrame:
    """Per customer: id spellings, settled gender and location, orders, spend and activity dates.

    Ids that differ only in case or outer spaces are one customer. Gender and
    location are the most frequent known ones, ties going to the value first
    by code point. Sales are aggregated per spelling and location first, so a
    busy account reaches the later steps as a few rows.
    """
    per_spelling = (
        clean.filter(F.col("user_id").isNotNull())
        .groupBy(F.lower(F.trim("user_id")).alias("customer_id"), "location", "user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("gender") == "Female").alias("female"),
            F.count_if(F.col("gender") == "Male").alias("male"),
            F.sum("total_price").alias("spent"),
            F.min("purchase_date").alias("first"),
            F.max("purchase_date").alias("last"),
        )
    )
    at_location = F.sum("orders").over(Window.partitionBy("customer_id", "location"))
    known = F.col("location").isNotNull() & (F.col("location") != "")
    candidate = F.when(known, F.struct((-at_location).alias("rows"), "location"))
    female, male = F.sum("female"), F.sum("male")
    gender = F.when((female > 0) & (female >= male), "Female").when(male > 0, "Male").otherwise("Other")
    return (
        per_spelling.withColumn("_candidate", candidate)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("user_id").alias("spellings"),
            gender.alias("gender"),
            F.min("_candidate")["location"].alias("location"),
            F.sum("orders").alias("total_orders"),
            F.sum("spent").alias("total_spent"),
            F.min("first").alias("first_purchase_date"),
            F.max("last").alias("last_purchase_date"),
        )
    )


def time_to_next_purchase(clean: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Survival curve of the days until customers buy again, after their first purchase date and after later ones.

    Every purchase date starts a wait. It ends with the next one, or is still
    open on the reporting date; open waits count as long as they have lasted.
    Each customer's dates are at most the calendar's days, however busy the account.
    """
    bought = clean.where(F.col("user_id").isNotNull() & (F.col("purchase_date") < as_of_date(as_of)))
    in_order = Window.partitionBy("user_id").orderBy("purchase_date")
    following = F.lead("purchase_date").over(in_order)
    waits = bought.select("user_id", "purchase_date").distinct().select(
        F.when(F.row_number().over(in_order) == 1, "first").otherwise("repeat").alias("customer_stage"),
        F.datediff(F.coalesce(following, as_of_date(as_of)), "purchase_date").alias("days"),
        following.isNotNull().cast("bigint").alias("ended"),
    )
    # From here on there is one row per stage and number of days.
    per_day = waits.groupBy("customer_stage", "days").agg(F.count(F.lit(1)).alias("waits"), F.sum("ended").alias("returned"))
    stage = Window.partitionBy("customer_stage")
    lasted = per_day.withColumn("waiting", F.sum("waits").over(stage.orderBy(F.desc("days")))).where("returned > 0")
    stays = 1 - F.col("returned") / F.col("waiting")
    earlier = stage.orderBy("days")
    product = F.when(F.min(stays).over(earlier) <= 0, 0.0).otherwise(F.exp(F.sum(F.log(stays)).over(earlier)))
    return lasted.select("customer_stage", "days", "waiting", "returned", product.alias("share_not_returned"))


def customer_habits(clean: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per customer: orders, spend, and days since the last purchase (never negative)."""
    dated = clean.where(F.col("user_id").isNotNull() & F.col("purchase_date").isNotNull())
    since = F.greatest(F.datediff(as_of_date(as_of), F.max("purchase_date")), F.lit(0))
    return dated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_price"), F.lit(0)).alias("total_spent"),
        since.alias("days_since_last"),
    )


def habit_scores(habits: DataFrame) -> DataFrame:
    """``habits`` with the three figures on a log scale, each with mean 0 and standard deviation 1 (0 if all are equal)."""
    logs = {c: F.log1p(F.col(c.removeprefix("_")).cast("double")) for c in _SCORES}
    logged = habits.withColumns(logs)
    facts = logged.agg(*[f(c).alias(f"{f.__name__}{c}") for c in logs for f in (F.avg, F.stddev_pop)]).first()
    scaled = {c: (F.col(c) - (facts[f"avg{c}"] or 0.0)) / (facts[f"stddev_pop{c}"] or 1.0) for c in logs}
    return logged.withColumns(scaled)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return ((points[:, None] - centres) ** 2).sum(2)


def _centres(points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """One run of weighted k-means: its cost and centres. Starting points are drawn far from one another."""
    centres = points[random.choice(len(points), p=weights / weights.sum())][None]
    while len(centres) < k:
        chance = _distances(points, centres).min(1) * weights
        centres = np.vstack([centres, points[random.choice(len(points), p=chance / chance.sum())]])
    for _ in range(100):
        label = _distances(points, centres).argmin(1)
        members = np.bincount(label, weights, k)
        sums = np.stack([np.bincount(label, weights * column, k) for column in points.T], axis=1)
        moved = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
        if np.allclose(moved, centres, atol=1e-9):
            break
        centres = moved
    return float((_distances(points, centres).min(1) * weights).sum()), centres


def _silhouette(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> float:
    """Mean silhouette by squared distance.

    A point's mean squared distance to a cluster is that to its centre plus the
    cluster's own spread, so no pair of points is compared.
    """
    apart = _distances(points, centres)
    label, rows = apart.argmin(1), np.arange(len(points))
    members = np.bincount(label, weights, len(centres))
    spread = np.bincount(label, weights * apart[rows, label], len(centres)) / np.maximum(members, 1)
    mean = np.where(members > 0, apart + spread, np.inf)
    own = mean[rows, label] * members[label] / np.maximum(members[label] - 1, 1)
    mean[rows, label] = np.inf
    other = mean.min(1)
    score = np.where(members[label] > 1, (other - own) / np.maximum(np.maximum(own, other), 1e-300), 0)
    return float(np.average(score, weights=weights))


def _best_centres(cells: pd.DataFrame) -> pd.DataFrame:
    """The cheapest of several k-means runs for the number of clusters ``k`` of these rows, with its silhouette."""
    k, cells = int(cells["k"].iloc[0]), cells.sort_values(_SCORES)
    points, weights = cells[_SCORES].to_numpy(), cells["customers"].to_numpy()
    if len(points) < k:
        return pd.DataFrame({"k": [], "silhouette": [], "centres": []}, dtype=object)
    random = np.random.default_rng(k)
    _, centres = min((_centres(points, weights, k, random) for _ in range(_STARTS)), key=lambda run: run[0])
    return pd.DataFrame({"k": [k], "silhouette": [_silhouette(points, weights, centres)], "centres": [centres.tolist()]})


def cluster_customers(scored: DataFrame) -> DataFrame:
    """``user_id`` and the three figures of every customer, with ``cluster``, counted from 1 by falling mean spend.

    ``scored`` is a stored table of ``habit_scores``. Customers of nearly equal
    scores meet in one cell, and k-means runs on the cells, weighted by their
    customers, one task per number of clusters: scores span a few standard
    deviations, so the cells stay few however many customers there are. The
    number of clusters with the best silhouette counts.
    """
    cell = [F.round(F.col(c) / CELL).alias(f"{c}_cell") for c in _SCORES]
    cells = scored.groupBy(*cell).agg(*[F.avg(c).alias(c) for c in _SCORES], F.count(F.lit(1)).cast("double").alias("customers"))
    tried = cells.select(*_SCORES, "customers", F.explode(F.array(*map(F.lit, CLUSTERS))).alias("k")).groupBy("k")
    found = tried.applyInPandas(_best_centres, "k int, silhouette double, centres array<array<double>>").collect()
    columns = ["user_id", "total_orders", "total_spent", "days_since_last"]
    if not found:
        return scored.select(*columns, F.lit(1).alias("cluster"))
    centres = max(found, key=lambda r: (r.silhouette, -r.k)).centres
    away = [sum((F.col(c) - x) * (F.col(c) - x) for c, x in zip(_SCORES, centre, strict=True)) for centre in centres]
    nearest = F.array_min(F.array(*[F.struct(d.alias("away"), F.lit(i).alias("nearest")) for i, d in enumerate(away)]))
    grouped = scored.select(*columns, nearest["nearest"].alias("nearest"))
    spend = grouped.groupBy("nearest").agg(F.avg("total_spent").alias("spend"))
    numbers = spend.select("nearest", F.row_number().over(Window.orderBy(F.desc("spend"), "nearest")).alias("cluster"))
    return grouped.join(F.broadcast(numbers), "nearest").select(*columns, "cluster")
