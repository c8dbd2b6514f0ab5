"""Decimal arithmetic for money and rates.

Sums of doubles depend on row order, and doubles cannot reliably detect rounding ties or exact
threshold matches. Values are therefore computed as decimals, rounded half to even, and cast to
double only at the end. Values outside the decimal range, where a double has no cent precision
anyway, fall back to double arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,18)"
_MAX_EXACT_PRICE = 1e9
_MAX_EXACT_VALUE = 1e18


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def decimal_literal(value: float) -> Column:
    """Return an exact decimal literal, so that 0.1 is one tenth rather than the nearest double."""
    return F.lit(Decimal(str(value)))


def amount(price: Column | str) -> Column:
    """Return the part of a price that is summed as a decimal: the price minus its ``excess``."""
    price = _to_column(price)
    wide_type = "decimal(30,10)"
    fraction = price.try_cast(wide_type) - F.rint(price).try_cast(wide_type)
    in_range_amount = F.when(
        F.abs(price) < _MAX_EXACT_PRICE, price.try_cast(AMOUNT_TYPE)
    )
    return in_range_amount.otherwise(fraction.cast(AMOUNT_TYPE))


def excess(price: Column | str) -> Column:
    """Round a price to whole units if it is large enough to overflow a decimal sum, else null."""
    return F.when(F.abs(price) >= _MAX_EXACT_PRICE, F.rint(price))


def revenue() -> Column:
    """Add the summed ``amount`` and ``excess`` columns, rounded to cents; nulls count as 0."""
    rounded_amount = F.coalesce(F.bround("amount", 2), F.lit(0))
    excess_units = F.coalesce("excess", F.lit(0.0))
    return _coalesce_to_double(
        rounded_amount + excess_units.try_cast("decimal(30,0)"), excess_units
    )


def exact_sum(values: Column | str) -> Column:
    """Aggregate function: sum values already rounded to at most four decimal places."""
    in_range = F.max(F.abs(values)) < _MAX_EXACT_VALUE
    return _coalesce_to_double(
        F.when(in_range, F.sum(_to_decimal(values))),
        F.sum(_to_column(values).cast("double")),
    )


def exact_product(value: Column | str, factor: Column | int) -> Column:
    """Multiply a rounded value by a count or a ``decimal_literal``."""
    return _coalesce_to_double(_to_decimal(value) * factor, _to_column(value) * factor)


def round_half_even(value: Column | str, places: int) -> Column:
    """Round half to even and return a double."""
    return F.bround(value, places).cast("double")


def round_money(value: Column | str) -> Column:
    """Round a monetary amount to cents; null (an empty sum) becomes 0."""
    return F.coalesce(round_half_even(value, 2), F.lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts or monetary amounts to 18 decimal places; null if the denominator is 0."""
    operands = [_to_column(numerator), _to_column(denominator)]
    exact = F.try_divide(*(operand.try_cast("decimal(20,2)") for operand in operands))
    return _coalesce_to_double(
        exact, F.try_divide(*(operand.cast("double") for operand in operands))
    )


def rounded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio between 0 and 1, rounded to four decimal places."""
    return round_half_even(safe_divide(numerator, denominator), 4)


def to_percent(ratio: Column | str, places: int = 1) -> Column:
    """Convert a ratio to a rounded percentage."""
    return round_half_even(F.bround(ratio, places + 2) * 100, places)


def difference(value: Column | str, base: Column | str) -> Column:
    """Return ``value - base`` for two rounded values."""
    return _coalesce_to_double(
        _to_decimal(value) - _to_decimal(base), _to_column(value) - _to_column(base)
    )


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``(value - base) / base`` for two monetary amounts; null if the base is 0."""
    return safe_divide(difference(value, base), base)


def _to_decimal(value: Column | str) -> Column:
    """Cast a double rounded to at most four places back to a decimal; null on overflow."""
    return _to_column(value).try_cast("decimal(22,4)")


def _coalesce_to_double(exact: Column, approximate: Column) -> Column:
    """Cast ``exact`` to the nearest double, falling back to ``approximate`` if it is null.

    Spark rounds a double using its shortest decimal representation, so ties are preserved.
    """
    return F.coalesce(exact.cast("double"), approximate)
