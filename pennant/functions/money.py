"""Exact arithmetic on monetary amounts. Amounts stay decimal so that sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(28,2)"
WHOLE_DECIMAL_TYPE = "decimal(38,0)"


def spend(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Sum the amounts that match the optional `where` condition, returning 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_TYPE)


def to_cents_sql(amount: str) -> str:
    """Return SQL that converts an amount to integer cents, with enough precision to multiply two amounts."""
    return f"CAST(CAST({amount} AS {MONEY_TYPE}) * 100 AS {WHOLE_DECIMAL_TYPE})"


def to_cents(amount: str) -> Column:
    """Convert an amount, given as a SQL expression, to integer cents."""
    return F.expr(to_cents_sql(amount))


def divmod_sql(dividend: str, divisor: str) -> tuple[str, str]:
    """Return SQL for the quotient (truncated towards zero) and remainder of two integral decimals.

    Both are null for a zero divisor. The remainder is subtracted before dividing because Spark's `/`
    keeps only six decimal places and its `div` only 64 bits.
    """
    remainder = f"try_mod({dividend}, {divisor})"
    return (
        f"CAST(try_divide({dividend} - {remainder}, {divisor}) AS {WHOLE_DECIMAL_TYPE})",
        remainder,
    )


def percent(part: str, total: str, scale: int) -> Column:
    """Compute 100 * part / total as a double, rounding the exact ratio half to even. Null if `total` is 0."""
    quotient, remainder = divmod_sql(
        f"{to_cents_sql(part)} * {10 ** (2 + scale)}", to_cents_sql(total)
    )
    # Rounding depends only on whether the fractional part is below, at or above 0.5, so replace it with
    # 0.25, 0.5 or 0.75, which a double represents exactly. Adding 0 normalizes -0.0 to 0.0.
    fraction = f"(2 + sign(2 * abs({remainder}) - abs({to_cents_sql(total)}))) / 4 * sign({part}) * sign({total})"
    return F.expr(f"(rint(double({quotient}) + {fraction}) + 0) / {10**scale}")
