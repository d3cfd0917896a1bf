"""Reference SQL for risk features, scores, model comparison, drift and cohort reports (DuckDB).

Built on the cleaning SQL of ``care_sql`` and the attribute SQL of
``patients_sql``.  Model fitting has no SQL form; it is checked against a
direct optimisation in the tests.
"""

from __future__ import annotations

from lakeshore.plans import care_sql as C
from lakeshore.plans import patients_sql as P

FEATURES = ("phq9_latest", "phq9_delta_7d", "phq9_delta_30d", "no_show_ratio", "sessions_90d", "mean_refill_gap",
            "contacts_30d", "spike_ratio", "vulnerability_index")


def risk_features_sql(at: str = "2024-02-01") -> str:
    a = f"TIMESTAMP '{at} 00:00:00'"
    return f"""
WITH s AS (SELECT * FROM ({C.CLEAN_SCREENINGS_SQL}) WHERE phq9_score BETWEEN 0 AND 27),
base AS (
  SELECT patient_id,
    arg_max(phq9_score, (event_ts, event_id)) FILTER (WHERE event_ts < {a}) AS phq9_latest,
    arg_max(phq9_score, (event_ts, event_id)) FILTER (WHERE event_ts < {a} - INTERVAL 7 DAY) AS p7,
    arg_max(phq9_score, (event_ts, event_id)) FILTER (WHERE event_ts < {a} - INTERVAL 30 DAY) AS p30,
    max(phq9_score) FILTER (WHERE event_ts >= {a} AND event_ts < {a} + INTERVAL 30 DAY) AS fmax
  FROM s GROUP BY patient_id HAVING phq9_latest IS NOT NULL
),
appt AS (
  SELECT patient_id, replace(lower(trim(status)), '-', '_') AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY updated_ts DESC) AS rn
        FROM appointments WHERE updated_ts < {a}) WHERE rn = 1 AND patient_id IS NOT NULL
),
ns AS (SELECT patient_id, (count(*) FILTER (WHERE status = 'no_show')) / count(*) AS no_show_ratio
       FROM appt WHERE status IN ('attended', 'no_show') GROUP BY patient_id),
ses AS (SELECT patient_id, count(*) AS n FROM ({C.REFINE_SESSIONS_SQL})
        WHERE session_ts >= {a} - INTERVAL 90 DAY AND session_ts < {a} GROUP BY patient_id),
gap AS (SELECT patient_id, avg(gap_days) AS g FROM ({C.REFILL_GAPS_SQL})
        WHERE next_fill_date < DATE '{at}' GROUP BY patient_id),
con AS (SELECT patient_id, count(*) AS n FROM helpline_contacts WHERE patient_id IS NOT NULL
        AND contact_ts >= {a} - INTERVAL 30 DAY AND contact_ts < {a} GROUP BY patient_id),
spk AS (
  SELECT patient_id,
    CASE WHEN count(*) FILTER (WHERE contact_ts < {a} - INTERVAL 14 DAY) > 0 THEN
      (count(*) FILTER (WHERE contact_ts >= {a} - INTERVAL 14 DAY) / 14.0)
      / (count(*) FILTER (WHERE contact_ts < {a} - INTERVAL 14 DAY) / 76.0) END AS spike_ratio
  FROM helpline_contacts WHERE patient_id IS NOT NULL AND contact_ts >= {a} - INTERVAL 90 DAY AND contact_ts < {a}
  GROUP BY patient_id
),
vul AS (SELECT p.patient_id, i.vulnerability_index FROM ({P.PATIENT_ATTRIBUTES_SQL}) p
        JOIN ({P.AREA_INDEX_SQL}) i ON i.area_code = p.area_code)
SELECT b.patient_id, DATE '{at}' AS as_of, b.phq9_latest,
       CAST(b.phq9_latest - b.p7 AS INTEGER) AS phq9_delta_7d, CAST(b.phq9_latest - b.p30 AS INTEGER) AS phq9_delta_30d,
       ns.no_show_ratio, CAST(coalesce(ses.n, 0) AS BIGINT) AS sessions_90d, gap.g AS mean_refill_gap,
       CAST(coalesce(con.n, 0) AS BIGINT) AS contacts_30d, spk.spike_ratio, vul.vulnerability_index,
       CAST(CASE WHEN b.fmax IS NULL THEN NULL WHEN b.fmax >= b.phq9_latest + 5 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM base b
LEFT JOIN ns USING (patient_id) LEFT JOIN ses USING (patient_id) LEFT JOIN gap USING (patient_id)
LEFT JOIN con USING (patient_id) LEFT JOIN spk USING (patient_id) LEFT JOIN vul USING (patient_id)
"""


def _test_score() -> str:
    terms = " + ".join(f"0.2 * coalesce(CAST({f} AS DOUBLE), 0.0)" for f in FEATURES)
    return f"1.0 / (1.0 + exp(-(-1.0 + {terms})))"


def score_risk_bands_sql(at: str = "2024-03-01") -> str:
    return f"""
SELECT patient_id, as_of, risk_score,
       CASE WHEN risk_score >= 0.7 THEN 'high' WHEN risk_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_band
FROM (SELECT patient_id, as_of, {_test_score()} AS risk_score FROM ({risk_features_sql(at)}))
"""


def compare_models_sql(at: str = "2024-02-01") -> str:
    return f"""
WITH f AS (SELECT * FROM ({risk_features_sql(at)}) WHERE label IS NOT NULL),
a AS (SELECT f.*, p.gender, p.region FROM f LEFT JOIN ({P.PATIENT_ATTRIBUTES_SQL}) p USING (patient_id)),
m AS (
  SELECT label, 'champion' AS model, {_test_score()} AS score, gender, region FROM a
  UNION ALL SELECT label, 'challenger', phq9_latest / 27.0, gender, region FROM a
),
sl AS (
  SELECT 'all' AS slice_type, CAST(NULL AS VARCHAR) AS slice_value, model, score, label FROM m
  UNION ALL SELECT 'gender', gender, model, score, label FROM m
  UNION ALL SELECT 'region', region, model, score, label FROM m
),
cnt AS (
  SELECT slice_type, slice_value, model, count(*) AS row_count,
         count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn, count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
         count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label <> 1) AS nn
  FROM sl GROUP BY ALL
),
pairs AS (
  SELECT p.slice_type, p.slice_value, p.model,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM sl p JOIN sl n ON p.slice_type = n.slice_type AND p.slice_value IS NOT DISTINCT FROM n.slice_value
       AND p.model = n.model AND p.label = 1 AND n.label <> 1
  GROUP BY ALL
)
SELECT c.slice_type, c.slice_value, c.model, c.row_count,
       CASE WHEN c.np > 0 AND c.nn > 0 THEN pairs.wins / (c.np * c.nn) END AS auc, c.tp, c.fp, c.tn, c.fn
FROM cnt c LEFT JOIN pairs ON pairs.slice_type = c.slice_type
     AND pairs.slice_value IS NOT DISTINCT FROM c.slice_value AND pairs.model = c.model
"""


def drift_report_sql(baseline: str = "2024-01-01", current: str = "2024-03-01") -> str:
    cols = (*FEATURES, "risk_score")

    def long(side, at):
        body = f"SELECT *, {_test_score()} AS risk_score FROM ({risk_features_sql(at)})"
        parts = " UNION ALL ".join(f"SELECT '{side}' AS side, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM x"
                                   for c in cols)
        return f"(WITH x AS ({body}) {parts})"

    return f"""
WITH l AS (SELECT * FROM {long('b', baseline)} UNION ALL SELECT * FROM {long('c', current)}),
bd AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM l WHERE side = 'b' GROUP BY feature),
t AS (SELECT feature, count(*) FILTER (WHERE side = 'b') AS baseline_rows,
             count(*) FILTER (WHERE side = 'c') AS current_rows FROM l GROUP BY feature),
k AS (
  SELECT l.feature, l.side,
    CASE WHEN l.value IS NULL THEN 10 WHEN bd.lo IS NULL OR bd.hi = bd.lo THEN 0
         ELSE least(greatest(CAST(floor((l.value - bd.lo) / ((bd.hi - bd.lo) / 10)) AS INTEGER), 0), 9) END AS bucket
  FROM l JOIN bd USING (feature)
),
g AS (SELECT t.*, unnest(range(0, 11)) AS bucket FROM t),
sh AS (
  SELECT g.feature, g.baseline_rows, g.current_rows,
    greatest((SELECT count(*) FROM k WHERE k.feature = g.feature AND k.bucket = g.bucket AND k.side = 'b')
             / g.baseline_rows, 0.0001) AS b,
    greatest((SELECT count(*) FROM k WHERE k.feature = g.feature AND k.bucket = g.bucket AND k.side = 'c')
             / g.current_rows, 0.0001) AS c
  FROM g
)
SELECT feature, sum((c - b) * ln(c / b)) AS psi, baseline_rows, current_rows FROM sh GROUP BY ALL
"""


def _snapshot_with_attributes() -> str:
    return f"""
SELECT s.*, CAST(date_trunc('week', s.snapshot_date) AS DATE) AS week_start, p.region, p.gender, p.birth_year
FROM ({C.daily_snapshot_sql()}) s LEFT JOIN ({P.PATIENT_ATTRIBUTES_SQL}) p USING (patient_id)
"""


COHORT_TRENDS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN year(snapshot_date) - birth_year < 25 THEN '<25'
                 WHEN year(snapshot_date) - birth_year < 45 THEN '25-44'
                 WHEN year(snapshot_date) - birth_year < 65 THEN '45-64'
                 WHEN birth_year IS NOT NULL THEN '65+' END AS age_band
  FROM ({_snapshot_with_attributes()})
),
e AS (
  SELECT week_start, 'all' AS grouping_set, CAST(NULL AS VARCHAR) AS group_value, patient_id, phq9_score_latest FROM r
  UNION ALL SELECT week_start, 'region', region, patient_id, phq9_score_latest FROM r
  UNION ALL SELECT week_start, 'age_band', age_band, patient_id, phq9_score_latest FROM r
  UNION ALL SELECT week_start, 'gender', gender, patient_id, phq9_score_latest FROM r
)
SELECT week_start, grouping_set, group_value, count(*) AS patient_days, avg(phq9_score_latest) AS avg_phq9,
       count(DISTINCT patient_id) FILTER (WHERE phq9_score_latest >= 20) AS high_risk_patients
FROM e GROUP BY ALL
"""

WEEKLY_RISK_KPIS_SQL = f"""
SELECT week_start, region, avg(phq9_score_latest / 27.0) AS avg_risk_score,
       count(*) FILTER (WHERE phq9_score_latest / 27.0 >= 0.7) AS high_risk_count,
       avg(phq9_score_latest) AS avg_phq9
FROM ({_snapshot_with_attributes()}) GROUP BY ALL
"""
