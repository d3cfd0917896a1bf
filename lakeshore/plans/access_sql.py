"""Reference SQL for waiting lists, care after a crisis and customer retention."""

from __future__ import annotations

from lakeshore.plans.care_sql import REFINE_APPOINTMENTS_SQL, REFINE_SESSIONS_SQL
from lakeshore.plans.orders_sql import LATEST_ORDERS_SQL
from lakeshore.plans.patients_sql import PATIENT_ATTRIBUTES_SQL

APPOINTMENT_BACKLOG_SQL = f"""
WITH a AS (
  SELECT service_line, epoch_us(booked_ts) AS b, CAST(timezone('UTC', booked_ts) AS DATE) AS booked_day,
         CAST(timezone('UTC', CASE WHEN status = 'cancelled' THEN least(greatest(updated_ts, booked_ts), scheduled_ts)
                                   ELSE scheduled_ts END) AS DATE) AS end_day
  FROM ({REFINE_APPOINTMENTS_SQL}) WHERE valid_schedule
),
days AS (
  SELECT service_line, CAST(unnest(generate_series(min(booked_day), DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM a GROUP BY service_line
)
SELECT d.service_line, d.day, count(*) FILTER (WHERE booked_day = day) AS booked, count(*) FILTER (WHERE end_day = day) AS ended,
       count(*) FILTER (WHERE end_day > day) AS waiting,
       sum(epoch_us(CAST(day + 1 AS TIMESTAMP)) - b) FILTER (WHERE end_day > day)
         / (count(*) FILTER (WHERE end_day > day) * 86400000000.0) AS mean_days_waited
FROM days d JOIN a ON a.service_line = d.service_line AND a.booked_day <= d.day
GROUP BY ALL
"""

CRISIS_FOLLOW_UP_SQL = f"""
WITH care AS (
  SELECT patient_id, scheduled_ts AS at FROM ({REFINE_APPOINTMENTS_SQL}) WHERE status = 'attended' AND valid_schedule
  UNION ALL SELECT patient_id, session_ts FROM ({REFINE_SESSIONS_SQL})
),
crises AS (
  SELECT h.contact_id, h.patient_id, min(epoch_us(care.at) - epoch_us(h.contact_ts)) / 86400000000.0 AS days
  FROM (SELECT *, row_number() OVER () AS n FROM helpline_contacts) h LEFT JOIN care ON care.patient_id = h.patient_id AND care.at > h.contact_ts
  WHERE h.escalated AND h.patient_id IS NOT NULL AND epoch_us(h.contact_ts) <= epoch_us(TIMESTAMP '2024-04-01' - INTERVAL 30 DAY)
  GROUP BY h.n, h.contact_id, h.patient_id
)
SELECT region, count(*) AS contacts, count(*) FILTER (WHERE days <= 7) AS followed_7d, count(*) FILTER (WHERE days <= 30) AS followed_30d,
       count(*) FILTER (WHERE days <= 7) / count(*) AS share_7d, count(*) FILTER (WHERE days <= 30) / count(*) AS share_30d,
       median(days) FILTER (WHERE days <= 30) AS median_days
FROM crises LEFT JOIN ({PATIENT_ATTRIBUTES_SQL}) p USING (patient_id) GROUP BY region
"""

CUSTOMER_RETENTION_SQL = f"""
WITH o AS (
  SELECT customer_id, total_amount, CAST(date_trunc('week', order_date) AS DATE) AS week
  FROM ({LATEST_ORDERS_SQL}) WHERE order_status = 'DELIVERED' AND order_date IS NOT NULL
),
c AS (SELECT customer_id, min(week) AS cohort_week FROM o GROUP BY customer_id),
n AS (SELECT cohort_week, count(*) AS customers FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, customers, count(DISTINCT customer_id) AS active,
       count(DISTINCT customer_id) / customers AS retention, CAST(sum(total_amount) AS DECIMAL(18,4)) AS revenue
FROM o JOIN c USING (customer_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, customers
"""
