"""Portfolio studies over the analysis base: rotation, allocation, peers and a next-day forecast.

Sectors and calendar months or days are few (the prefix rules and the calendar bound them),
so tables keyed by them stay small at any number of stocks.  Stocks are not: their
comparison with each other runs in blocks of bounded size.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.columns import safe_ratio

#: Stocks in one block of the correlation matrix.
PEER_BLOCK = 1000
FORECAST_INPUTS = ("daily_return", "selic_rate", "usd_brl")


# ---------------------------------------------------------------- sector rotation


def sector_month_returns(m: DataFrame) -> DataFrame:
    """``sector, month, ret``: mean over a sector's stocks of last by first close of the month, less 1."""
    stocks = (m.groupBy("sector", "ticker", F.trunc("date", "month").alias("month"))
              .agg(F.min_by("close_price", "date").alias("_first"), F.max_by("close_price", "date").alias("_last")))
    return (stocks.groupBy("sector", "month").agg(F.avg(safe_ratio("_last", "_first") - 1.0).alias("ret"))
            .filter("ret IS NOT NULL"))


def sector_rotation(m: DataFrame, held: int = 3) -> DataFrame:
    """Each month hold the ``held`` best sectors of the month before, against holding all sectors.

    Ties go to the name that sorts first.  A month whose preceding calendar month has no
    rows is left out; it does not break the compounding.
    """
    months = sector_month_returns(m).groupBy("month").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("ret")).alias("loss"), "sector"))).alias("ranked"),
        F.map_from_entries(F.collect_list(F.struct("sector", "ret"))).alias("returns"),
        F.avg("ret").alias("market"))
    chosen = months.select(F.add_months("month", 1).alias("month"),
                           F.slice("ranked", 1, held)["sector"].alias("held_sectors"))
    got = F.filter(F.transform("held_sectors", lambda s: F.try_element_at("returns", s)), lambda r: r.isNotNull())
    total = F.aggregate(got, F.lit(0.0), lambda a, r: a + r)
    rows = months.join(chosen, "month").select(
        "month", "held_sectors", F.try_divide(total, F.size(got)).alias("rotation"), "market")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def compounded(c: str):
        return (F.product(F.coalesce(F.col(c), F.lit(0.0)) + 1.0).over(so_far) - 1.0) * 100.0

    return rows.select(
        "month", "held_sectors", (F.col("rotation") * 100.0).alias("rotation_return_pct"),
        (F.col("market") * 100.0).alias("market_return_pct"),
        compounded("rotation").alias("cumulative_rotation_pct"), compounded("market").alias("cumulative_market_pct"))


# ---------------------------------------------------------------- sector allocation


def least_variance_weights(cov: np.ndarray, tolerance: float = 1e-7, max_steps: int = 200_000) -> np.ndarray:
    """Non-negative weights summing to 1 with the least ``w' cov w``.

    Every step shifts weight between the two entries that gain most.  It stops when the
    variance is proven to lie within ``tolerance`` of the minimum, relative to itself.
    """
    w = np.zeros(len(cov))
    w[np.argmin(np.diag(cov))] = 1.0
    for _ in range(max_steps):
        slope = cov @ w
        to = int(np.argmin(slope))
        if w @ slope - slope[to] <= tolerance / 2 * (w @ slope):
            break
        source = int(np.argmax(np.where(w > 0, slope, -np.inf)))
        bend = cov[to, to] + cov[source, source] - 2 * cov[to, source]
        gain = slope[source] - slope[to]
        step = w[source] if bend <= 0 else min(w[source], gain / bend)
        if step <= 0:
            break
        w[to] += step
        w[source] = 0.0 if step == w[source] else w[source] - step
    return w / w.sum()


def sector_allocation(m: DataFrame) -> DataFrame:
    """Long-only sector weights with the least variance of daily return.

    Uses the dates on which every sector has a return; fewer than two give no rows.  Spark
    reduces the returns to one moment per pair of sectors, which alone reaches the driver.
    """
    daily = (m.groupBy("sector", "date").agg(F.avg("daily_return").alias("ret")))
    n_sectors = daily.agg(F.countDistinct("sector").alias("n"))
    shared = (daily.filter("ret IS NOT NULL").groupBy("date")
              .agg(F.sort_array(F.collect_list(F.struct("sector", "ret"))).alias("a"))
              .join(F.broadcast(n_sectors), F.size("a") == F.col("n")).select("a"))
    pairs = (shared.select("a", F.explode("a").alias("x")).select("x", F.explode("a").alias("y"))
             .groupBy(F.col("x.sector").alias("x"), F.col("y.sector").alias("y"))
             .agg(F.covar_samp("x.ret", "y.ret").alias("cov"), F.avg("x.ret").alias("mean"),
                  F.count(F.lit(1)).alias("days")).filter("days > 1").toPandas())
    schema = "sector string, weight double, annualized_return_pct double, annualized_volatility_pct double"
    if pairs.empty:
        return m.sparkSession.createDataFrame([], schema)
    cov = pairs.pivot(index="x", columns="y", values="cov").sort_index().sort_index(axis=1)
    matrix = (cov.to_numpy(float) + cov.to_numpy(float).T) / 2
    means = pairs.groupby("x")["mean"].first()
    rows = [(sector, float(w), float(means[sector]) * 252 * 100, math.sqrt(max(var, 0.0) * 252) * 100)
            for sector, w, var in zip(cov.index, least_variance_weights(matrix), np.diag(matrix))]
    return m.sparkSession.createDataFrame(rows, schema)


# ---------------------------------------------------------------- peers


def _best_peers(left: pd.DataFrame, right: pd.DataFrame, k: int, min_days: int) -> Iterator[tuple]:
    """The ``k`` best partners in ``right`` of every stock in ``left``.

    Matrix products find the candidates; each is then computed again from its shared days,
    so a pair has one value from whichever side it is seen.
    """
    def matrix(rows: pd.DataFrame):
        x = np.stack([np.asarray(v, float) for v in rows["returns"]])
        known = ~np.isnan(x)
        return x, known.astype(float), np.where(known, x, 0.0)

    (x, kx, zx), (y, ky, zy) = matrix(left), matrix(right)
    days = kx @ ky.T
    n = np.maximum(days, 1)
    sx, sy = zx @ ky.T, kx @ zy.T
    with np.errstate(invalid="ignore", divide="ignore"):
        rough = (zx @ zy.T - sx * sy / n) / np.sqrt((zx**2 @ ky.T - sx**2 / n) * (kx @ (zy**2).T - sy**2 / n))
    names, others = left["ticker"].to_numpy(), right["ticker"].to_numpy()
    for i, ticker in enumerate(names):
        able = np.flatnonzero((days[i] >= min_days) & (others != ticker))
        # A value that rounding spoiled (a side that hardly moves) is tried first.
        guess = np.where(np.isfinite(rough[i, able]), rough[i, able], np.inf)
        able, guess = able[np.argsort(-guess, kind="stable")], np.sort(-guess)
        found: list[tuple] = []
        for j, g in zip(able, -guess):
            if len(found) >= k and g < sorted((f[0] for f in found), reverse=True)[k - 1] - 1e-6:
                break
            both = (kx[i] > 0) & (ky[j] > 0)
            a, b = x[i, both], y[j, both]
            if a.min() == a.max() or b.min() == b.max():
                continue
            a, b = a - a.mean(), b - b.mean()
            r = float((a * b).sum() / math.sqrt((a * a).sum() * (b * b).sum()))
            found.append((min(1.0, max(-1.0, r)), others[j], int(both.sum())))
        for r, peer, shared in sorted(found, key=lambda f: (-f[0], f[1].encode()))[:k]:
            yield ticker, peer, r, shared


def closest_peers(m: DataFrame, start: dt.date, end: dt.date, k: int = 10, min_days: int = 30) -> DataFrame:
    """Each stock's ``k`` most correlated others by daily return over their shared dates in the range.

    Every stock is compared with every other.  Stocks are dealt into blocks, and a task
    compares two blocks; it hands on ``k`` partners a stock, never all pairs.
    """
    rows = (m.filter(F.col("year").between(start.year, end.year) & F.col("date").between(F.lit(start), F.lit(end))
                     & F.col("daily_return").isNotNull()))
    span = (end - start).days + 1
    by_day = F.map_from_entries(F.collect_list(F.struct(F.datediff("date", F.lit(start)).alias("d"), "daily_return")))
    stocks = rows.groupBy("ticker").agg(by_day.alias("_r")).select(
        "ticker", F.transform(F.sequence(F.lit(0), F.lit(span - 1)),
                              lambda d: F.coalesce(F.try_element_at("_r", d), F.lit(float("nan")))).alias("returns"))
    blocks = max(1, -(-rows.select("ticker").distinct().count() // PEER_BLOCK))
    own = stocks.withColumn("_block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = own.withColumn("_other", every).withColumn("is_left", F.explode(F.array(F.lit(True), F.lit(False))))
    left_block = F.when(F.col("is_left"), F.col("_block")).otherwise(F.col("_other"))
    right_block = F.when(F.col("is_left"), F.col("_other")).otherwise(F.col("_block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows[rows["is_left"]], rows[~rows["is_left"]]
        found = _best_peers(one, other, k, min_days) if len(one) and len(other) else []
        return pd.DataFrame(list(found), columns=["ticker", "peer_ticker", "correlation", "shared_days"])

    best = met.groupBy(left_block, right_block).applyInPandas(
        compare, "ticker string, peer_ticker string, correlation double, shared_days bigint")
    order = Window.partitionBy("ticker").orderBy(F.col("correlation").desc(), "peer_ticker")
    return (best.withColumn("peer_rank", F.row_number().over(order)).filter(F.col("peer_rank") <= k)
            .select("ticker", "peer_rank", "peer_ticker", "correlation", "shared_days"))


# ---------------------------------------------------------------- next-day direction


def with_next_close(m: DataFrame) -> DataFrame:
    """Adds ``next_date`` and ``actual_up``: whether the stock's next close is higher (NULL without one)."""
    w = Window.partitionBy("ticker").orderBy("date")
    return m.select("ticker", "date", *FORECAST_INPUTS, F.lead("date").over(w).alias("next_date"),
                    (F.lead("close_price").over(w) > F.col("close_price")).alias("actual_up"))


@dataclass(frozen=True)
class DirectionModel:
    """Log-odds of a higher close: a base and, for each input, its mean, spread and weight."""

    base: float
    inputs: dict[str, tuple[float, float, float]] = field(default_factory=dict)

    def probability_up(self) -> Column:
        """The forecast as a column expression over the inputs."""
        odds = F.lit(self.base)
        for name, (mean, spread, weight) in self.inputs.items():
            odds = odds + scaled_input(name, mean, spread) * weight
        return 1 / (1 + F.exp(-odds))


def scaled_input(name: str, mean: float, spread: float) -> Column:
    """Deviations from the mean, held within three, so that levels never seen in training cannot drive a forecast.

    A NULL counts as the mean.
    """
    deviations = F.coalesce((F.col(name).cast("double") - mean) / spread, F.lit(0.0))
    return F.greatest(F.lit(-3.0), F.least(F.lit(3.0), deviations))


def fit_direction(rows: DataFrame) -> DirectionModel:
    """A logistic model of ``actual_up``; rows of one outcome only give its certainty, and none an even chance."""
    rows = rows.filter("actual_up IS NOT NULL")
    stats = rows.agg(F.avg(F.col("actual_up").cast("int")).alias("share"),
                     *[f(c).alias(f"{name}_{c}") for c in FORECAST_INPUTS
                       for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]).first()
    if stats["share"] in (None, 0.0, 1.0):
        return DirectionModel({None: 0.0, 0.0: -math.inf, 1.0: math.inf}[stats["share"]])
    scales = {c: (stats[f"mean_{c}"] or 0.0, stats[f"sd_{c}"] or 1.0) for c in FORECAST_INPUTS}
    scaled = rows.select(F.col("actual_up").cast("double").alias("label"),
                         array_to_vector(F.array(*(scaled_input(c, *scales[c]) for c in FORECAST_INPUTS))).alias("features"))
    model = LogisticRegression(regParam=0.001).fit(scaled)
    weights = zip(FORECAST_INPUTS, model.coefficients.toArray().tolist())
    return DirectionModel(model.intercept, {c: (*scales[c], weight) for c, weight in weights})


def forecast_direction(rows: DataFrame, model: DirectionModel) -> DataFrame:
    """``ticker, date, probability_up, predicted_up, actual_up`` for every row."""
    return rows.withColumn("probability_up", model.probability_up()).select(
        "ticker", "date", "probability_up", (F.col("probability_up") >= 0.5).alias("predicted_up"), "actual_up")


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """One row: forecasts with a known outcome, their mean log loss and hit rate."""
    p = F.least(F.greatest(F.col("probability_up"), F.lit(1e-15)), F.lit(1 - 1e-15))
    return forecasts.filter("actual_up IS NOT NULL").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(-F.log(F.when(F.col("actual_up"), p).otherwise(1 - p))).alias("log_loss"),
        F.avg((F.col("predicted_up") == F.col("actual_up")).cast("int")).alias("hit_rate"))
