"""Reference SQL for the refreshed clinical layers."""

from __future__ import annotations

import datetime as dt

from lakeshore.plans.care_sql import daily_snapshot_sql


def snapshot_changes_sql(day: str = "2024-03-01") -> str:
    """Per day, rows that differ between the snapshot of all that landed before ``day`` and that of everything."""
    last = dt.date.fromisoformat(day) - dt.timedelta(days=1)
    early = f"(SELECT * FROM screening_events WHERE CAST(timezone('UTC', _ingest_ts) AS DATE) < DATE '{day}') early"
    return f"""
SELECT snapshot_date, count(*) FILTER (WHERE b.patient_id IS NULL) AS rows_added,
       count(*) FILTER (WHERE b.patient_id IS NOT NULL AND a.patient_id IS NOT NULL) AS rows_changed,
       count(*) FILTER (WHERE a.patient_id IS NULL) AS rows_removed
FROM ({daily_snapshot_sql(end=last.isoformat()).replace("FROM screening_events", f"FROM {early}")}) b
FULL JOIN ({daily_snapshot_sql()}) a USING (patient_id, snapshot_date)
WHERE b.patient_id IS NULL OR a.patient_id IS NULL OR a.phq9_score_latest IS DISTINCT FROM b.phq9_score_latest
   OR a.gad7_score_latest IS DISTINCT FROM b.gad7_score_latest
GROUP BY snapshot_date
"""
