"""Exact decimal arithmetic.

``avg`` on ``decimal(18,2)`` rounds to six places before any final rounding,
so a mean that must round half away from zero to two places is computed here
from an exact sum and count in integer hundredths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def exact_mean(column: str, scale: int = 2, out: str = "decimal(18,2)") -> Column:
    """Aggregate: mean of the non-null values, rounded half away from zero.

    The sum is taken exactly, scaled to integer units of ``10**-scale`` and
    divided with integral division after adding half the count, so halves round
    exactly whatever the number of rows.  NULL when there is no value.
    """
    c = _sql_ident(column)
    unit = 10**scale
    units = f"CAST(sum({c}) * {unit} AS DECIMAL(38,0))"
    n = f"count({c})"
    q = f"((2 * abs({units}) + {n}) div (2 * {n}))"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN NULL "
        f"ELSE CAST(CAST(CASE WHEN {units} < 0 THEN -{q} ELSE {q} END AS DECIMAL(38,0)) / {unit} AS {out}) END"
    )


def exact_sum(column: str, out: str = "decimal(28,2)") -> Column:
    """Aggregate: exact sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(F.col(column)), F.lit(0)).cast(out)
