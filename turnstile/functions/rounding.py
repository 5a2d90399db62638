"""Rounding helpers: half to even for features, half away from zero for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, rint

# Digits beyond this decimal place in a mean or ratio are floating-point summation error.
PRE_ROUNDING_DECIMALS = 9


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, pre-rounding so that an aggregate's result does not depend on summation order."""
    return F.round(F.round(value, PRE_ROUNDING_DECIMALS), decimals)


def round_half_even(value: Column, decimals: int) -> Column:
    """Like `round_half_away`, but round half to even (banker's rounding)."""
    return bround(F.round(value, PRE_ROUNDING_DECIMALS), decimals)


def round_to_bigint(value: Column) -> Column:
    """Round half away from zero and cast to bigint."""
    return round_half_away(value, 0).try_cast("bigint")


def round_scaled(value: Column, decimals: int) -> Column:
    """Round a double half to even by scaling it by a power of ten. Cheap enough to apply to every row."""
    scale = 10.0**decimals
    return rint(value * scale) / scale
