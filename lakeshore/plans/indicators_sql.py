"""Reference SQL for the risk indicators, over all screenings and contacts at once."""

RISK_INDICATORS_SQL = """
WITH scores AS (
  SELECT patient_id, event_ts, phq9_score, row_number() OVER (PARTITION BY patient_id ORDER BY event_ts DESC, event_id DESC) AS n
  FROM screening_events WHERE patient_id IS NOT NULL AND phq9_score BETWEEN 0 AND 27
),
p AS (
  SELECT patient_id, max(phq9_score) FILTER (WHERE n = 1) AS phq9_latest, max(event_ts) FILTER (WHERE n = 1) AS phq9_ts,
         max(phq9_score) FILTER (WHERE n = 1) - max(phq9_score) FILTER (WHERE n = 2) AS phq9_change
  FROM scores GROUP BY patient_id
),
c AS (
  SELECT patient_id, max(contact_ts) AS last_contact_ts, count(*) FILTER (WHERE contact_ts > newest - INTERVAL 336 HOUR) AS recent_contacts
  FROM helpline_contacts, (SELECT max(contact_ts) AS newest FROM helpline_contacts WHERE patient_id IS NOT NULL)
  WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT patient_id, phq9_latest, phq9_ts, phq9_change, last_contact_ts, coalesce(recent_contacts, 0) AS recent_contacts
FROM p FULL JOIN c USING (patient_id)
"""
