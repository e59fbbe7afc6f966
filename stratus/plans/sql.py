"""SQL fragments used by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states, in plain set-based SQL over the same tables, what a
job returns; the test suite runs it in DuckDB and compares.
"""


def exact_mean_sql(column: str) -> str:
    """Mean of non-null values rounded half away from zero to 2 places, in exact integer hundredths."""
    s = f"CAST(sum({column}) * 100 AS HUGEINT)"
    n = f"count({column})"
    q = f"((2 * abs({s}) + {n}) // (2 * {n}))"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DECIMAL(38,0)) "
        f"* CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END"
    )
