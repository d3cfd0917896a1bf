"""Reference SQL for the duplicate report, written for DuckDB.

States what ``lakeshore.plans.duplicates.duplicate_report`` returns over the
source tables registered as views under their own names.
"""

from __future__ import annotations

from lakeshore.plans.duplicates import SOURCE_KEYS


def _one_source_sql(table: str, keys: tuple[str, ...]) -> str:
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS source_table, '{",".join(keys)}' AS key_columns,
       coalesce(sum(k_rows), 0) AS rows,
       coalesce(sum(CASE WHEN null_key THEN k_rows END), 0) AS null_key_rows,
       count(*) AS distinct_keys,
       count(*) FILTER (WHERE k_rows > 1) AS repeated_keys,
       coalesce(sum(k_rows - 1), 0) AS extra_rows,
       coalesce(sum(k_rows - k_distinct), 0) AS exact_copy_rows,
       coalesce(max(k_rows), 0) AS max_copies
FROM (SELECT {key_list}, bool_or({any_null}) AS null_key, sum(n) AS k_rows, count(*) AS k_distinct
      FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
      GROUP BY {key_list})"""


def duplicate_report_sql() -> str:
    return "\nUNION ALL\n".join(_one_source_sql(t, k) for t, k in SOURCE_KEYS)
