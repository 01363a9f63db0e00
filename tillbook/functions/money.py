"""Exact arithmetic and formatting for monetary amounts, which are always decimal, never floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    format_number,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

from tillbook.schema import AMOUNT, TOTAL

CURRENCY = "Gs."


def total(amount: Column | str, weight: Column | None = None) -> Column:
    """Sum the amounts, optionally multiplying each by `weight`. Returns 0 if there are none."""
    if weight is not None:
        # Decimal multiplication is slow, so skip it for the common case of weight 1.
        amount = col(amount) if isinstance(amount, str) else amount
        amount = when(weight == 1, amount).otherwise(amount * weight)
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def to_cents(amount: Column) -> Column:
    """Convert a single sale's amount to integer cents. Its twelve digits are well within double precision."""
    return rint(amount.cast("double") * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents * lit(Decimal("0.01"))).cast(AMOUNT)


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Divide an amount by a positive count, rounding once to cents, half away from zero.

    Uses integer division because a decimal quotient is already rounded, and double rounding
    can be off by a cent. Returns null if the count is 0.
    """
    divisor = when(count > 0, count.cast("long"))
    cents = call_function("div", F.abs(amount) * 200 + divisor, divisor * 2)
    return from_cents(cents * signum(amount).cast("long"))


def list_amount(quantity: Column, price: Column) -> Column:
    """Compute the sale amount at list price."""
    return (quantity * price).cast("decimal(21,2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in floating point, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_currency(amount: Column) -> Column:
    """Format an amount as `Gs. 1,234,567`, using half-even rounding to whole units."""
    return concat(lit(f"{CURRENCY} "), format_number(amount, 0))
