"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage
codegen. Money is summed as DECIMAL and converted to DOUBLE once at the
end: the stored values have two decimals, so the sums are exact and do not
depend on how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLED = "Cancelled"
MONEY = "decimal(18,2)"
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_status(status: str | Column = "status") -> Column:
    """An order counts as a sale unless its status is exactly 'Cancelled'; null counts."""
    return ~col(status).eqNullSafe(F.lit(CANCELLED))


def money(c: str | Column) -> Column:
    """A two-decimal amount as an exact decimal."""
    return col(c).cast(MONEY)


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price_per_unit") -> Column:
    """quantity x unit price as an exact decimal."""
    return col(quantity).cast("decimal(20,0)") * money(price)


def money_sum(c: Column) -> Column:
    """Exact sum of decimal amounts, returned as double; 0 for no rows."""
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY)).cast("double")


def money_sum_or_null(c: Column) -> Column:
    return F.sum(c).cast("double")


def month_key(ts: str | Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def trunc_long(c: Column) -> Column:
    """Truncate toward zero to a bigint."""
    return c.cast("bigint")


def round_cents(c: Column) -> Column:
    """Round a double to cents, half to even on the binary value."""
    return F.rint(c * 100) / 100


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """num / den as double, ``default`` when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def pct(num: Column, den: Column, default: float = 0.0) -> Column:
    return F.coalesce(F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double")), F.lit(default))


def sig12_key(c: Column) -> Column:
    """An exact sort key for a positive double rounded to 12 significant digits.

    The value is written as mantissa x 10^e with a 12-digit integer
    mantissa; the key (e + 400) x 10^13 + mantissa orders like the rounded
    values and stays an exact integer in a double. Non-positive values get 0.
    Pure arithmetic, so it stays in generated code (unlike string formatting).
    """
    e = F.floor(F.log10(c))
    mant = F.rint(c / F.pow(F.lit(10.0), e - 11))
    e2 = F.when(mant >= 1e12, e + 1).otherwise(e)
    mant2 = F.when(mant >= 1e12, F.rint(mant / 10)).otherwise(mant)
    return F.when(c > 0, (e2 + 400) * F.lit(1e13) + mant2).otherwise(F.lit(0.0))
