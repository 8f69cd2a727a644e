"""Arithmetic helpers that are safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null (no ANSI error)."""
    return F.when(den.isNotNull() & (den != F.lit(0)), num.cast("double") / den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, 0.0 when it is undefined."""
    return F.coalesce(ratio(num, den), F.lit(0.0))
