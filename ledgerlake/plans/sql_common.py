"""Helpers for writing the reference SQL (DuckDB dialect)."""


def half_up_ratio(num: str, den: str, scale: int, precision: int = 38) -> str:
    """Exact ``round(num / den, scale)`` half away from zero, as a decimal.

    DuckDB divides decimals as doubles, which misrounds ties such as ``.325``;
    this scales both operands to integers (up to 10 decimals) and divides
    128-bit integers instead.
    """
    n = f"CAST(CAST(({num}) AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    factor = 10 ** scale
    unit = f"CAST('{1 / factor:.{scale}f}' AS DECIMAL({precision},{scale}))" if scale else "1"
    return (
        f"(CAST(sign({n}) * sign({d}) * ((abs({n}) * {factor} * 2 + abs({d})) // (2 * abs({d})))"
        f" AS DECIMAL({precision},0)) * {unit})"
    )
