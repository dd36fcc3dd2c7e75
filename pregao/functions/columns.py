"""Scalar column expressions shared by the operators.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and are safe under ANSI mode (no cast or division that can
raise on dirty input).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKER_SUFFIX = ".SA"
PRICE_TYPE = "decimal(12,4)"
VALUE_TYPE = "decimal(18,6)"

# Leading or trailing white space: spaces, tabs, line breaks, form feeds.
_EDGE_SPACE = r"^\s+|\s+$"
# A day/month/year date with one- or two-digit day and month and a four-digit year.
_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A plain decimal number: optional sign, digits, optional point followed by digits.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_ticker(symbol: str | Column, suffix: str = TICKER_SUFFIX) -> Column:
    """Canonical exchange ticker of a landed symbol spelling.

    Surrounding white space is removed, the rest upper-cased and ``suffix``
    appended unless already present.  Inner characters are kept, so the
    mapping is idempotent.
    """
    core = F.upper(F.regexp_replace(_col(symbol), _EDGE_SPACE, ""))
    return F.when(core.endswith(suffix), core).otherwise(F.concat(core, F.lit(suffix)))


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinities become NULL; NULL stays NULL."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(math.inf)), None).otherwise(c)


def to_price(c: str | Column, places: int = 4, dtype: str = PRICE_TYPE) -> Column:
    """A vendor double as a fixed-point price: rounded half to even, then typed.

    Values that are not finite or do not fit the type become NULL.
    """
    return F.bround(finite_or_null(c), places).try_cast(dtype)


def parse_dmy_date(text: str | Column) -> Column:
    """``d/m/yyyy`` text as a date; NULL for any other spelling or a day not in the calendar."""
    text = _col(text)
    return F.when(text.rlike(_DMY), F.try_to_date(text, "d/M/yyyy"))


def parse_plain_decimal(text: str | Column, dtype: str = VALUE_TYPE) -> Column:
    """A plain decimal number, surrounding white space allowed, as ``dtype``; else NULL."""
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), trimmed.try_cast(dtype))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is NULL or zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(c: str | Column) -> Column:
    """A fraction expressed in percent."""
    return _col(c).cast("double") * F.lit(100.0)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero, as SQL ``ROUND`` does."""
    return F.round(_col(c), places)


def annualize(c: str | Column, periods: int = 252) -> Column:
    """Scale a per-period standard deviation to a yearly one."""
    return _col(c) * F.lit(math.sqrt(periods))


def rate_category(rate: str | Column) -> Column:
    """Policy-rate bands: below 5, 8, 11, 14 percent; anything else, NULL included, Very High."""
    rate = _col(rate)
    return (F.when(rate < 5, "Very Low")
            .when(rate < 8, "Low")
            .when(rate < 11, "Moderate")
            .when(rate < 14, "High")
            .otherwise("Very High"))
