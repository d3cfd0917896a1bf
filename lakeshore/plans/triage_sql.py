"""Reference SQL for the clinicians' worklist."""

from __future__ import annotations

from lakeshore.plans.care_sql import REFINE_APPOINTMENTS_SQL, REFINE_SESSIONS_SQL
from lakeshore.plans.risk_sql import FEATURES, risk_features_sql


def triage_worklist_sql(at: str = "2024-03-01") -> str:
    parts = {f: f"0.2 * coalesce(CAST({f} AS DOUBLE), 0.0)" for f in FEATURES}
    ranked = " UNION ALL ".join(f"SELECT patient_id, '{f}' AS name, {i} AS place, {part} AS part FROM scored" for i, (f, part) in enumerate(parts.items()))
    known = REFINE_APPOINTMENTS_SQL.replace("FROM appointments", f"FROM (SELECT * FROM appointments WHERE updated_ts < TIMESTAMPTZ '{at} 00:00:00+00')")
    return f"""
WITH scored AS (SELECT *, 1.0 / (1.0 + exp(-(-4.0 + {' + '.join(parts.values())}))) AS risk_score FROM ({risk_features_sql(at)})),
why AS (SELECT * FROM ({ranked}) WHERE part > 0 QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY part DESC, place) <= 3)
SELECT patient_id, as_of, risk_score,
       coalesce((SELECT list(name ORDER BY part DESC, place) FROM why w WHERE w.patient_id = s.patient_id), []) AS reasons,
       (SELECT max(session_ts) FROM ({REFINE_SESSIONS_SQL}) r WHERE r.patient_id = s.patient_id AND session_ts < TIMESTAMPTZ '{at} 00:00:00+00') AS last_session_ts,
       (SELECT min(scheduled_ts) FROM ({known}) a WHERE a.patient_id = s.patient_id AND status = 'scheduled' AND valid_schedule
          AND scheduled_ts >= TIMESTAMPTZ '{at} 00:00:00+00') AS next_appointment_ts
FROM scored s WHERE risk_score >= 0.7
"""
