"""Reference SQL for risk histories, therapy outcomes and relapses."""

from __future__ import annotations

from lakeshore.plans.care_sql import CLEAN_SCREENINGS_SQL, REFINE_SESSIONS_SQL, daily_snapshot_sql

PATIENT_RISK_HISTORY_SQL = f"""
WITH days AS (
  SELECT patient_id, snapshot_date, CASE WHEN phq9_score_latest / 27 >= 0.7 THEN 2 WHEN phq9_score_latest / 27 >= 0.4 THEN 1 ELSE 0 END AS band
  FROM ({daily_snapshot_sql()})
),
islands AS (
  SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY patient_id, band ORDER BY snapshot_date) AS INTEGER) AS island FROM days
),
runs AS (
  SELECT patient_id, band, min(snapshot_date) AS from_date, max(snapshot_date) AS to_date, count(*) AS days_held
  FROM islands GROUP BY patient_id, band, island
)
SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS period_no, ['low', 'medium', 'high'][band + 1] AS risk_band,
       from_date, to_date, CAST(days_held AS INTEGER) AS days_held, band > lag(band) OVER w AS escalated
FROM runs WINDOW w AS (PARTITION BY patient_id ORDER BY from_date)
"""

THERAPY_OUTCOMES_SQL = f"""
WITH snap AS ({daily_snapshot_sql()}),
first AS (
  SELECT patient_id, modality, CAST(timezone('UTC', session_ts) AS DATE) AS start FROM ({REFINE_SESSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY session_ts, session_id) = 1
)
SELECT f.modality, CAST((s.snapshot_date - f.start) // 7 AS INTEGER) AS weeks_since_start, count(*) AS patients,
       avg(s.phq9_score_latest) AS mean_phq9, avg(s.phq9_score_latest - b.phq9_score_latest) AS mean_change
FROM first f JOIN snap b ON b.patient_id = f.patient_id AND b.snapshot_date = f.start
JOIN snap s ON s.patient_id = f.patient_id AND s.snapshot_date >= f.start AND (s.snapshot_date - f.start) % 7 = 0
GROUP BY ALL
"""

RELAPSE_AFTER_REMISSION_SQL = f"""
WITH n AS (
  SELECT patient_id, event_ts, phq9_score, row_number() OVER (PARTITION BY patient_id ORDER BY event_ts, event_id) AS i
  FROM ({CLEAN_SCREENINGS_SQL}) WHERE phq9_score BETWEEN 0 AND 27
),
ill AS (SELECT patient_id, min(i) AS i FROM n WHERE phq9_score >= 10 GROUP BY patient_id),
well AS (
  SELECT n.patient_id, min(n.i) AS i, arg_min(event_ts, n.i) AS well_at
  FROM n JOIN ill ON ill.patient_id = n.patient_id AND n.i > ill.i WHERE phq9_score < 5 GROUP BY n.patient_id
),
ends AS (
  SELECT w.patient_id, w.well_at, min(event_ts) FILTER (WHERE phq9_score >= 10) AS relapse, max(event_ts) AS last_seen
  FROM well w JOIN n ON n.patient_id = w.patient_id AND n.i >= w.i GROUP BY w.patient_id, w.well_at
),
recent AS (
  SELECT DISTINCT e.patient_id FROM ends e JOIN ({REFINE_SESSIONS_SQL}) s
    ON s.patient_id = e.patient_id AND s.session_ts < e.well_at AND s.session_ts >= e.well_at - INTERVAL 90 DAY
),
followed AS (
  SELECT r.patient_id IS NOT NULL AS had_therapy, relapse IS NOT NULL AS relapsed,
         (epoch_us(coalesce(relapse, last_seen)) - epoch_us(well_at)) // 604800000000 AS weeks
  FROM ends e LEFT JOIN recent r ON r.patient_id = e.patient_id
),
every AS (SELECT had_therapy, unnest(range(max(weeks) + 1)) AS week FROM followed GROUP BY had_therapy),
curve AS (
  SELECT e.had_therapy, week, count(*) AS at_risk, count(*) FILTER (WHERE weeks = week AND relapsed) AS relapses
  FROM every e JOIN followed f ON f.had_therapy = e.had_therapy AND f.weeks >= e.week GROUP BY e.had_therapy, week
)
SELECT had_therapy, CAST(week AS INTEGER) AS weeks_since_remission, at_risk, relapses,
       product(1 - relapses / at_risk) OVER (PARTITION BY had_therapy ORDER BY week) AS relapse_free
FROM curve
"""
