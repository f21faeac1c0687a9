"""SQL helpers shared by the DuckDB reference queries of all domains.

The reference queries define each report's expected output, favouring simplicity over scalability.
They declare their own constants so that they do not inherit mistakes from the Spark code.
"""

from collections.abc import Sequence


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str, grouped: bool = False) -> str:
    """Build SQL to parse trimmed text as a number or null, removing commas if ``grouped``."""
    cleaned = (
        f"replace(trim({expr}, ' '), ',', '')" if grouped else f"trim({expr}, ' ')"
    )
    is_number = rf"regexp_full_match({cleaned}, '[+-]?[0-9]+(\.[0-9]+)?')"
    return f"CASE WHEN {is_number} THEN {finite_or_null(f'TRY_CAST({cleaned} AS DOUBLE)')} END"


def round_half_up(expr: str, scale: int) -> str:
    """Build SQL that rounds a value as a decimal, with ties rounded away from zero."""
    return f"round(({expr})::DECIMAL(38, 9), {scale})::DOUBLE"


def cells(*reports: tuple[str, str, Sequence[str], str]) -> str:
    """Build SQL to unpivot (name, query, key columns, measures) reports into one row per value."""
    selects = []
    for report_name, query, key_cols, measures in reports:
        key_expr = (
            " || '|' || ".join(
                f"coalesce({col_name}::VARCHAR, '<null>')" for col_name in key_cols
            )
            or "''"
        )
        measure_names = ", ".join(f"'{measure}'" for measure in measures.split())
        measure_values = ", ".join(f"{measure}::DOUBLE" for measure in measures.split())
        selects.append(
            f"SELECT '{report_name}' AS report, {key_expr} AS item, unnest([{measure_names}]) AS measure,"
            f" unnest([{measure_values}]) AS value FROM ({query})"
        )
    return "\nUNION ALL\n".join(selects)
