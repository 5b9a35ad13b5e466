"""Small text helpers for writing reference SQL (DuckDB dialect) beside the jobs."""


def pct_sql(x: str, n: str) -> str:
    """100 * x / n rounded half up to two decimals, NULL when n is 0, in integer arithmetic."""
    return f"(CASE WHEN ({n}) = 0 THEN NULL ELSE ((20000 * ({x}) + ({n})) // (2 * ({n}))) / 100.0 END)"


def missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def norm_sql(c: str) -> str:
    """Trim spaces only (not other white space) and lower-case."""
    return f"lower(trim({c}, ' '))"
