"""Rent and fee ranges written as ``lo-hi`` text.

Two readings exist. The strict one (used for costs) accepts only an optional
``+``, digits, ``-``, optional ``+``, digits and any number of trailing ``-``,
with both numbers fitting a 32-bit int. The loose one (used for published
prices) reads the first two ``-``-separated tokens as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict cost range: optional '+', digits, '-', optional '+', digits, trailing '-' only.
RANGE_PATTERN = r"^\+?([0-9]+)-\+?([0-9]+)-*\z"

# A listing whose range starts with these characters publishes no price.
UNPRICED_PREFIX = "0-0"


def priced(range_col: Column) -> Column:
    """True when a rent range is published: not null and not starting with ``0-0``.

    ``0-050`` is unpriced and ``0-900`` is priced: only the first three
    characters are compared.
    """
    return range_col.isNotNull() & ~range_col.startswith(UNPRICED_PREFIX)


def range_bounds(range_col: Column) -> tuple[Column, Column, Column]:
    """``(valid, lo, hi)`` of the strict reading; ``lo`` and ``hi`` are null if invalid."""
    matches = range_col.rlike(RANGE_PATTERN)
    lo = F.when(matches, F.regexp_extract(range_col, RANGE_PATTERN, 1).try_cast("int"))
    hi = F.when(matches, F.regexp_extract(range_col, RANGE_PATTERN, 2).try_cast("int"))
    valid = F.coalesce(lo.isNotNull() & hi.isNotNull(), F.lit(False))
    return valid, F.when(valid, lo), F.when(valid, hi)


def range_error(range_col: Column) -> Column:
    """Why a range fails the strict reading, or null when it passes."""
    valid, _, _ = range_bounds(range_col)
    return (F.when(range_col.isNull(), F.lit("null range"))
            .when(~range_col.rlike(RANGE_PATTERN), F.lit("malformed range"))
            .when(~valid, F.lit("bound out of int range")))


def price_bounds(range_col: Column) -> tuple[Column, Column]:
    """``(minprice, maxprice)``: the first two ``-`` tokens as doubles, else null.

    Decimals and surrounding spaces pass and extra tokens are ignored, so
    ``9.5-12`` gives 9.5 and 12.0 and ``1-2-3`` gives 1.0 and 2.0.
    """
    parts = F.split(range_col, "-")
    return (F.get(parts, 0).try_cast("double"), F.get(parts, 1).try_cast("double"))
