"""NULL-safe Pearson correlation, grouped or windowed.

Spark's ``corr`` raises ``DIVIDE_BY_ZERO`` under ANSI mode when one side is
constant, which is routine for a policy rate that stays flat for weeks.  This
version works on complete pairs only and returns NULL, never an error or NaN,
when there are too few pairs or either side has no spread.

The grouped form is built from Spark's numerically stable ``covar_samp`` and
``stddev_samp``, so it runs as a partial aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pairs(x: str | Column, y: str | Column) -> tuple[Column, Column, Column]:
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    return both, F.when(both, x.cast("double")), F.when(both, y.cast("double"))


def _pearson(n: Column, cov: Column, sd_x: Column, sd_y: Column, varies: Column,
             min_pairs: int) -> Column:
    r = F.try_divide(cov, sd_x * sd_y)
    clipped = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    return F.when((n >= F.lit(max(min_pairs, 2))) & varies, clipped)


def pearson(x: str | Column, y: str | Column, min_pairs: int = 2) -> Column:
    """Aggregate: correlation of ``x`` and ``y`` over rows where both are non-NULL.

    A constant side is detected with ``min < max``: merging partial
    aggregates can leave a deviation of 1e-16 on constant data, so the
    deviation itself is not an exact test here.
    """
    both, px, py = _pairs(x, y)
    varies = (F.min(px) < F.max(px)) & (F.min(py) < F.max(py))
    return _pearson(F.count_if(both), F.covar_samp(px, py), F.stddev_samp(px),
                    F.stddev_samp(py), varies, min_pairs)


def rolling_pearson(rows: DataFrame, key: str, order: str, x: str, others: dict[str, str], window: int,
                    min_pairs: int = 2) -> DataFrame:
    """``key, order`` and one sliding correlation of ``x`` per entry of ``others`` (result name -> column).

    A frame holds the last ``window`` rows of a key.  Its sums are differences of two running sums, so
    a row costs the same whatever the window.  Values are centred per key first, which keeps the differences
    accurate.  A constant side is found exactly, without arithmetic: it has no change of value between two
    pairs of the frame.
    """
    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy(order)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    sides = {name: _pairs(x, y) for name, y in others.items()}

    rows = rows.select(key, order, F.row_number().over(ordered).alias("_at"), *[c for name, (both, px, py) in sides.items() for c in (
        both.alias(f"{name}_n"), px.alias(f"{name}_x"), py.alias(f"{name}_y"),
        F.avg(px).over(by_key).alias(f"{name}_mx"), F.avg(py).over(by_key).alias(f"{name}_my"))])

    sums, changes = [], []
    for name in others:
        both, px, py = (F.col(f"{name}_{c}") for c in "nxy")
        dx, dy = px - F.col(f"{name}_mx"), py - F.col(f"{name}_my")
        terms = {"n": both.cast("int"), "x": dx, "y": dy, "xx": dx * dx, "yy": dy * dy, "xy": dx * dy}
        sums += [F.coalesce(F.sum(term).over(so_far), F.lit(0)).alias(f"{name}_s{t}") for t, term in terms.items()]
        # The pair before each change of value; the latest such pair tells whether a frame holds a change.
        before = F.last(F.when(both, F.col("_at")), ignorenulls=True).over(earlier)
        changes += [F.when(side != F.last(side, ignorenulls=True).over(earlier), before).alias(f"{name}_c{c}")
                    for c, side in (("x", px), ("y", py))]
    rows = rows.select(key, order, "_at", *sums, *changes)

    def inside(name: str) -> Column:
        """The correlation over the current row's frame."""
        n, sx, sy, sxx, syy, sxy = (F.col(f"{name}_s{t}") - F.coalesce(F.lag(f"{name}_s{t}", window).over(ordered), F.lit(0))
                                    for t in ("n", "x", "y", "xx", "yy", "xy"))
        varies = [F.max(f"{name}_c{c}").over(so_far) > F.col("_at") - window for c in "xy"]
        cov, var_x, var_y = (s - F.try_divide(a * b, n) for s, a, b in ((sxy, sx, sy), (sxx, sx, sx), (syy, sy, sy)))
        spread = F.sqrt(F.greatest(var_x, F.lit(0.0))), F.sqrt(F.greatest(var_y, F.lit(0.0)))
        return _pearson(n, cov, *spread, varies[0] & varies[1], min_pairs).alias(name)

    return rows.select(key, order, *map(inside, others))
