"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def midnight(day: dt.date) -> Column:
    """``day`` at 00:00 as a zone-less timestamp literal."""
    return F.lit(dt.datetime(day.year, day.month, day.day))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def fractional_days(later: Column, earlier: Column) -> Column:
    """Elapsed days between two timestamps, with the fraction of a day kept."""
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return micros / F.lit(SECONDS_PER_DAY * 1e6)


def scope_admits(scope: Column, value: Column) -> Column:
    """True when a comma-separated scope admits ``value``.

    A NULL or empty scope admits everyone. Otherwise the value must equal one
    of the comma tokens exactly (case and blanks kept); a NULL value fails.
    """
    open_scope = scope.isNull() | (scope == F.lit(""))
    listed = F.coalesce(F.array_contains(F.split(scope, ",", -1), value), F.lit(False))
    return open_scope | listed


def discount_depth(offer_type: Column, value: Column, tier1_price: Column) -> Column:
    """Relative depth of an offer, by offer type; NULL for an unknown type."""
    return (F.when(offer_type.isin("percentage", "volume_bonus"), value / 100.0)
            .when(offer_type == "fixed_amount",
                  F.least(F.lit(1.0), value / F.greatest(tier1_price, F.lit(0.01))))
            .when(offer_type == "buy_x_get_y", F.lit(0.5))
            .when(offer_type == "bundle", F.lit(0.3))
            .when(offer_type == "free_gift", F.lit(0.2)))


def safe_ratio(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """numerator / denominator, ``default`` when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(default))


def weekday_sunday0(ts: Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(ts).cast("int")


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A reproducible pseudo-random 64-bit key from a seed and row keys.

    It depends only on the values, never on partitioning or row order.
    """
    return F.xxhash64(F.lit(int(seed)), *cols)


def seeded_uniform(seed: int, *cols: Column) -> Column:
    """A reproducible uniform draw in [0, 1) from a seed and row keys."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))
