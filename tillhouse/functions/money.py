"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles with cent precision. Floating-point sums depend on row order, so addition and
division are performed on integer cents and the results are converted back to doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS_TYPE = "decimal(28,0)"
# At or above this value, a double cannot distinguish consecutive cents.
_MAX_EXACT_CENTS = 2**53


def to_cents(amount: Column) -> Column:
    """Convert to decimal cents so that an outlier cannot overflow a sum. Magnitudes of 1e26 or more become null."""
    cents = F.rint(amount * 100)
    # Casting a double to decimal via bigint is much faster than casting directly.
    return F.when(
        F.abs(cents) < _MAX_EXACT_CENTS, cents.cast("bigint").cast(_CENTS_TYPE)
    ).otherwise(cents.try_cast(_CENTS_TYPE))


def from_cents(cents: Column) -> Column:
    return cents.cast("double") / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_cents(cents: Column | str) -> Column:
    """Sum integer cents and convert the total to an amount, returning 0 for empty or all-null input."""
    return from_cents(sum_or_zero(cents))


def value_in_cents(units: Column, price: Column) -> Column:
    """Return ``units * price`` in cents, as a decimal because the product may overflow a bigint."""
    return units.cast("decimal(19,0)") * to_cents(price)


def unit_price_cents(amount: Column, quantity: Column) -> Column:
    """Return ``amount / quantity`` in cents, rounded half away from zero, or null for a null or zero quantity."""
    cents = F.rint(amount * 100)
    units = quantity.cast("bigint")
    abs_quotient = F.call_function(
        "div", 2 * F.abs(cents).cast("bigint") + F.abs(units), 2 * F.abs(units)
    )
    quotient = F.when((cents < 0) == (units < 0), abs_quotient).otherwise(-abs_quotient)
    return F.when(
        units != 0,
        F.when(F.abs(cents) < _MAX_EXACT_CENTS, quotient).otherwise(
            F.rint(cents / units)
        ),
    )


def unit_price(amount: Column, quantity: Column) -> Column:
    return from_cents(unit_price_cents(amount, quantity))


def money_text(amount: Column) -> Column:
    """Format an amount with exactly two decimal places and no thousands separator, e.g. ``1234.50``."""
    return F.coalesce(
        amount.try_cast("decimal(38,2)").cast("string"), amount.cast("string")
    )
