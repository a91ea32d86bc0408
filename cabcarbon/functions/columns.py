"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def text_in(expression: str, values: Iterable[str]) -> Column:
    """Build an ``isin`` predicate for a long list of strings with a single JVM call.

    Values are hex-encoded because Spark interprets quotes and ``${...}`` in SQL string literals.
    """
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(values)
    )
    return F.expr(f"{expression} IN ({literals})" if literals else "false")


def explode_values(values: Iterable[object]) -> Column:
    """Explode a short list of literals, repeating each input row once per value."""
    return F.explode(F.lit(list(values)))


def sum_or_zero(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Return 0 if there are none."""
    column = as_column(column)
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding down. The result is exact even beyond double precision."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding up."""
    return floor_div(as_column(dividend) + (divisor - 1), divisor)


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the columns.

    Spark's built-in hash skips nulls, so (1, null) and (null, 1) would collide.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return F.expr(f"xxhash64({seed:d}L, {hash_args})")
