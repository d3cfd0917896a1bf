"""Reference SQL for the clinical cleaning and measures, written for DuckDB.

Each constant states what the matching query in ``lakeshore.plans.care``
returns, over the source tables registered as views under their own names.
Sessions run in UTC.
"""

from __future__ import annotations

CLEAN_SCREENINGS_SQL = """
SELECT event_id, patient_id, event_ts, source_system, phq9_score, gad7_score, audit_score,
       CAST(event_ts AS DATE) AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, event_ts, source_system ORDER BY event_id) AS rn
      FROM screening_events WHERE patient_id IS NOT NULL)
WHERE rn = 1
"""

REFINE_APPOINTMENTS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY updated_ts DESC) AS rn
                 FROM appointments) WHERE rn = 1 AND patient_id IS NOT NULL
), v AS (
  SELECT *, coalesce(scheduled_ts IS NOT NULL AND scheduled_ts >= booked_ts
                     AND epoch_us(scheduled_ts) - epoch_us(booked_ts) <= 365 * 86400000000, FALSE) AS valid_schedule
  FROM cur
)
SELECT appointment_id, patient_id, provider_id, service_line, booked_ts, scheduled_ts,
       replace(lower(trim(status)), '-', '_') AS status, slot_minutes, updated_ts,
       CASE WHEN valid_schedule THEN (epoch_us(scheduled_ts) - epoch_us(booked_ts)) / 86400000000.0 END AS wait_days,
       valid_schedule
FROM v
"""

REFINE_SESSIONS_SQL = """
SELECT DISTINCT session_id, patient_id, clinician_id, session_ts,
       CASE WHEN duration_min > 0 THEN duration_min END AS duration_min,
       lower(trim(modality)) AS modality, note_chars
FROM therapy_sessions WHERE patient_id IS NOT NULL
"""

REFINE_MEDICATION_SQL = """
SELECT fill_id, patient_id, drug_class, fill_date, CASE WHEN days_supply <> 0 THEN days_supply END AS days_supply,
       quantity, pharmacy_id
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, drug_class, fill_date, days_supply, quantity, pharmacy_id
                                   ORDER BY fill_id) AS rn
      FROM medication_fills WHERE patient_id IS NOT NULL)
WHERE rn = 1
"""

REFINE_HELPLINE_SQL = """
SELECT contact_id, patient_id, contact_ts, lower(trim(channel)) AS channel,
       CASE WHEN topics IS NULL THEN NULL ELSE list_sort(list_distinct(topics)) END AS topics,
       CAST(coalesce(len(list_distinct(topics)), 0) AS INTEGER) AS topic_count,
       duration_sec, escalated, patient_id IS NULL AS anonymous
FROM helpline_contacts
"""

SCREENING_EXPECTATIONS_SQL = """
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE NOT coalesce(patient_id IS NOT NULL, FALSE)) AS valid_patient,
         count(*) FILTER (WHERE NOT coalesce(event_ts <= TIMESTAMP '2024-04-01 00:00:00', FALSE)) AS valid_event_ts,
         count(*) FILTER (WHERE NOT coalesce(phq9_score BETWEEN 0 AND 27, FALSE)) AS valid_phq9,
         count(*) FILTER (WHERE NOT coalesce(gad7_score BETWEEN 0 AND 21, FALSE)) AS valid_gad7,
         count(*) FILTER (WHERE NOT coalesce(audit_score IS NULL OR audit_score BETWEEN 0 AND 40, FALSE)) AS valid_audit,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT patient_id, event_ts, source_system FROM screening_events))
           AS unique_event
  FROM screening_events
), a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE NOT coalesce(patient_id IS NOT NULL AND scheduled_ts IS NOT NULL, FALSE)) AS mandatory_keys,
         count(*) FILTER (WHERE NOT coalesce(epoch_us(scheduled_ts) - epoch_us(booked_ts) <= 365 * 86400000000, FALSE))
           AS not_far_future
  FROM appointments
), r AS (
  SELECT 'screening_events' AS table_name, n, unnest(['valid_patient', 'valid_event_ts', 'valid_phq9', 'valid_gad7',
         'valid_audit', 'unique_event']) AS rule_name,
         unnest([valid_patient, valid_event_ts, valid_phq9, valid_gad7, valid_audit, unique_event]) AS failed FROM s
  UNION ALL
  SELECT 'appointments', n, unnest(['mandatory_keys', 'not_far_future']), unnest([mandatory_keys, not_far_future]) FROM a
)
SELECT rule_name, table_name, n - failed AS passed, failed,
       CASE WHEN n > 0 THEN failed / n ELSE 0.0 END AS fail_rate
FROM r
"""

DAILY_SNAPSHOT_SQL = """
WITH s AS ({clean}),
phq AS (SELECT patient_id, event_ts, event_id, phq9_score, event_date FROM s
        WHERE phq9_score BETWEEN 0 AND 27 AND event_date <= DATE '{end}'),
gad AS (SELECT patient_id, event_ts, event_id, gad7_score, event_date FROM s
        WHERE gad7_score BETWEEN 0 AND 21 AND event_date <= DATE '{end}'),
first AS (SELECT patient_id, greatest(min(event_date), DATE '{start}') AS d0 FROM phq GROUP BY patient_id),
days AS (SELECT patient_id, CAST(unnest(generate_series(d0, DATE '{end}', INTERVAL 1 DAY)) AS DATE) AS snapshot_date
         FROM first)
SELECT d.patient_id, d.snapshot_date,
  (SELECT arg_max(phq9_score, (event_ts, event_id)) FROM phq p
   WHERE p.patient_id = d.patient_id AND p.event_date <= d.snapshot_date) AS phq9_score_latest,
  (SELECT arg_max(gad7_score, (event_ts, event_id)) FROM gad g
   WHERE g.patient_id = d.patient_id AND g.event_date <= d.snapshot_date) AS gad7_score_latest
FROM days d
"""


def daily_snapshot_sql(start: str = "2023-07-01", end: str = "2024-03-31") -> str:
    return DAILY_SNAPSHOT_SQL.format(clean=CLEAN_SCREENINGS_SQL, start=start, end=end)


def score_deltas_sql() -> str:
    return f"""
WITH snap AS ({daily_snapshot_sql()})
SELECT a.patient_id, a.snapshot_date, a.phq9_score_latest,
       CAST(a.phq9_score_latest - b.phq9_score_latest AS INTEGER) AS phq9_delta_7d,
       CAST(a.phq9_score_latest - c.phq9_score_latest AS INTEGER) AS phq9_delta_30d
FROM snap a
LEFT JOIN snap b ON b.patient_id = a.patient_id AND b.snapshot_date = a.snapshot_date - INTERVAL 7 DAY
LEFT JOIN snap c ON c.patient_id = a.patient_id AND c.snapshot_date = a.snapshot_date - INTERVAL 30 DAY
"""


NO_SHOW_RATIO_SQL = f"""
SELECT patient_id, count(*) FILTER (WHERE status = 'attended') AS attended,
       count(*) FILTER (WHERE status = 'no_show') AS no_shows,
       (count(*) FILTER (WHERE status = 'no_show')) / count(*) AS no_show_ratio
FROM ({REFINE_APPOINTMENTS_SQL}) WHERE status IN ('attended', 'no_show')
GROUP BY patient_id
"""

NO_SHOW_HOTSPOTS_SQL = f"""
WITH p AS (
  SELECT provider_id, count(*) AS appointments, count(*) FILTER (WHERE status = 'no_show') AS no_shows
  FROM ({REFINE_APPOINTMENTS_SQL}) WHERE status IN ('attended', 'no_show') AND provider_id IS NOT NULL
  GROUP BY provider_id HAVING count(*) >= 5
)
SELECT provider_id, appointments, no_shows, no_shows / appointments AS no_show_ratio,
       CAST(rank() OVER (ORDER BY no_shows / appointments DESC) AS INTEGER) AS hotspot_rank
FROM p
"""

ACCESS_KPIS_SQL = f"""
SELECT provider_id, CAST(date_trunc('week', CAST(scheduled_ts AS DATE)) AS DATE) AS week_start,
       count(*) AS appointments,
       CAST(coalesce(sum(slot_minutes) FILTER (WHERE status IN ('attended', 'no_show')), 0) AS BIGINT) AS booked_minutes,
       CAST(coalesce(sum(slot_minutes) FILTER (WHERE status = 'attended'), 0) AS BIGINT) AS attended_minutes,
       CASE WHEN coalesce(sum(slot_minutes) FILTER (WHERE status IN ('attended', 'no_show')), 0) <> 0
            THEN coalesce(sum(slot_minutes) FILTER (WHERE status = 'attended'), 0)
                 / sum(slot_minutes) FILTER (WHERE status IN ('attended', 'no_show')) END AS utilisation
FROM ({REFINE_APPOINTMENTS_SQL})
WHERE valid_schedule AND provider_id IS NOT NULL AND status IN ('attended', 'no_show', 'cancelled')
GROUP BY ALL
"""

WAIT_TIME_PERCENTILES_SQL = f"""
SELECT service_line, count(*) AS appointments, avg(wait_days) AS mean_wait_days,
       quantile_cont(wait_days, 0.5) AS p50_wait_days, quantile_cont(wait_days, 0.9) AS p90_wait_days
FROM ({REFINE_APPOINTMENTS_SQL}) WHERE valid_schedule
GROUP BY service_line
"""

VISIT_REGULARITY_SQL = f"""
WITH g AS (
  SELECT patient_id, (epoch_us(session_ts) - epoch_us(lag(session_ts) OVER (PARTITION BY patient_id
           ORDER BY session_ts, session_id))) / 86400000000.0 AS gap
  FROM ({REFINE_SESSIONS_SQL})
)
SELECT patient_id, count(*) AS session_count, avg(gap) AS mean_gap_days,
       CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS gap_stddev_days
FROM g GROUP BY patient_id
"""

REFILL_GAPS_SQL = f"""
SELECT fill_id, patient_id, drug_class, fill_date, days_supply, next_fill_date,
       CAST(greatest(0, (next_fill_date - fill_date) - days_supply) AS INTEGER) AS gap_days
FROM (SELECT *, lead(fill_date) OVER (PARTITION BY patient_id, drug_class ORDER BY fill_date, fill_id) AS next_fill_date
      FROM ({REFINE_MEDICATION_SQL}))
WHERE next_fill_date IS NOT NULL
"""

REFILL_GAP_TREND_SQL = f"""
SELECT CAST(date_trunc('week', next_fill_date) AS DATE) AS week_start, drug_class, count(*) AS gaps,
       avg(gap_days) AS mean_gap_days, avg(CASE WHEN gap_days > 7 THEN 1.0 ELSE 0.0 END) AS share_over_7
FROM ({REFILL_GAPS_SQL}) WHERE gap_days IS NOT NULL
GROUP BY ALL
"""

CONTACT_SPIKE_SQL = """
SELECT patient_id,
       count(*) FILTER (WHERE contact_ts >= TIMESTAMP '2024-04-01' - INTERVAL 14 DAY) AS recent,
       count(*) FILTER (WHERE contact_ts < TIMESTAMP '2024-04-01' - INTERVAL 14 DAY) AS baseline,
       recent / 14.0 AS recent_rate, baseline / 76.0 AS baseline_rate,
       CASE WHEN baseline > 0 THEN (recent / 14.0) / (baseline / 76.0) END AS spike_ratio
FROM helpline_contacts
WHERE patient_id IS NOT NULL AND contact_ts >= TIMESTAMP '2024-04-01' - INTERVAL 90 DAY
  AND contact_ts < TIMESTAMP '2024-04-01'
GROUP BY patient_id
"""

INTERVENTION_LIFT_SQL = f"""
WITH r AS (
  SELECT *, coalesce(enrolled_ts IS NOT NULL AND enrolled_ts >= referred_ts, FALSE) AS enrolled
  FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, program ORDER BY referred_ts, referral_id) AS rn
        FROM program_referrals) WHERE rn = 1
), r2 AS (SELECT *, CASE WHEN enrolled THEN enrolled_ts ELSE referred_ts END AS index_ts FROM r),
s AS (SELECT * FROM ({CLEAN_SCREENINGS_SQL}) WHERE phq9_score BETWEEN 0 AND 27),
c AS (
  SELECT r2.referral_id, r2.program, r2.enrolled,
    (SELECT arg_max(phq9_score, (event_ts, event_id)) FROM s WHERE s.patient_id = r2.patient_id
       AND s.event_ts >= r2.index_ts + INTERVAL 28 DAY AND s.event_ts <= r2.index_ts + INTERVAL 90 DAY)
    - (SELECT arg_max(phq9_score, (event_ts, event_id)) FROM s WHERE s.patient_id = r2.patient_id
       AND s.event_ts >= r2.index_ts - INTERVAL 30 DAY AND s.event_ts <= r2.index_ts) AS change
  FROM r2
)
SELECT program, count(*) AS referrals, count(*) FILTER (WHERE enrolled) AS enrolled,
       (count(*) FILTER (WHERE enrolled)) / count(*) AS conversion_rate,
       avg(change) FILTER (WHERE enrolled) AS treated_mean_change,
       avg(change) FILTER (WHERE NOT enrolled) AS untreated_mean_change,
       avg(change) FILTER (WHERE enrolled) - avg(change) FILTER (WHERE NOT enrolled) AS lift
FROM c GROUP BY program
"""

PATIENT_JOURNEY_SQL = f"""
WITH e AS (
  SELECT patient_id, event_ts, 'screening' AS kind, CAST(event_id AS BIGINT) AS source_id, source_system AS detail
  FROM ({CLEAN_SCREENINGS_SQL})
  UNION ALL
  SELECT patient_id, scheduled_ts, 'appointment', appointment_id, status FROM ({REFINE_APPOINTMENTS_SQL})
  WHERE status IN ('attended', 'no_show') AND valid_schedule
  UNION ALL
  SELECT patient_id, session_ts, 'session', session_id, modality FROM ({REFINE_SESSIONS_SQL})
  UNION ALL
  SELECT patient_id, CAST(fill_date AS TIMESTAMP), 'fill', fill_id, drug_class FROM ({REFINE_MEDICATION_SQL})
  UNION ALL
  SELECT patient_id, contact_ts, 'contact', contact_id, lower(trim(channel)) FROM helpline_contacts
  WHERE patient_id IS NOT NULL
  UNION ALL
  SELECT patient_id, referred_ts, 'referral', referral_id, program FROM program_referrals WHERE patient_id IS NOT NULL
)
SELECT patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY event_ts, kind, source_id) AS INTEGER) AS seq,
       event_ts, kind, source_id, detail
FROM e
"""
