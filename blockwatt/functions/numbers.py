"""Missing-value handling, rounding, binning and logarithmic forecast error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    floor,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
    sqrt,
    when,
)

# The low-order bits of a sum of doubles depend on row order, so treat anything below 1e-9 as noise.
_BILLION = 1e9


def nan_to_null(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null since both mean missing data."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def round_float_noise(value: Column | str) -> Column:
    """Round to nine decimals so that summation error does not affect ties or bin edges."""
    return rint(nan_to_null(value) * _BILLION) / _BILLION


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals, with decimal ties away from zero: 1.005 becomes 1.01."""
    # Nearly all readings have two decimals at most and skip Spark's costly decimal rounding.
    return when(rint(value * 100) / 100 == value, value).otherwise(F.round(value, 2))


def round_mean_two_decimals(mean: Column) -> Column:
    """Round like ``round_two_decimals``, allowing for summation error when detecting ties."""
    billionths = rint(mean * _BILLION)
    # An offset of half a billionth breaks ties away from zero; adding 0 normalizes -0.0 to 0.0.
    return rint((billionths + signum(mean) / 2) / (_BILLION / 100)) / 100 + 0.0


def numeric_bin(value: Column | str, width: int = 10) -> Column:
    """Return the lower edge of the value's bin: -0.1 maps to -10 at the default width."""
    return floor(round_float_noise(value) / width) * width


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, ignoring null and NaN. Return 0 if no values remain."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


def squared_log_error(
    prediction: Column, label: Column, clip_label: bool = True
) -> Column:
    """Return the square of ``ln(1 + prediction) - ln(1 + label)``.

    Negative predictions are clipped to 0. Negative labels are also clipped if ``clip_label`` is
    set; otherwise a label of -1 or less yields null because the logarithm is undefined.
    """
    actual = _clip_negative(label) if clip_label else label
    return F.pow(log1p(_clip_negative(prediction)) - log1p(actual), 2)


def rmsle(prediction: Column, label: Column, clip_label: bool = True) -> Column:
    """Return a group's root mean squared logarithmic error, or null if there are no rows."""
    return sqrt(avg(squared_log_error(prediction, label, clip_label)))


def _clip_negative(value: Column) -> Column:
    # ``greatest`` would turn null into 0.
    return when(value < 0, 0.0).otherwise(value)
