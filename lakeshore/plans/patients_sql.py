"""Reference SQL for the patient queries, written for DuckDB.

Record linking is a transitive closure and has no plain SQL form; it is
checked against a union-find over the same identifiers instead.
"""

from __future__ import annotations

from lakeshore.plans.care_sql import PATIENT_JOURNEY_SQL

MASKED_VIEW_SQL = """
SELECT record_id, patient_id, source_system,
       CASE WHEN length(trim(full_name)) > 0 THEN upper(substr(trim(full_name), 1, 1)) END AS name_initial,
       CAST(year(birth_date) AS INTEGER) AS birth_year, gender,
       CASE WHEN national_id IS NOT NULL THEN '******' || right(national_id, 4) END AS national_id_masked,
       CASE WHEN phone IS NOT NULL THEN '***' || right(replace(phone, ' ', ''), 4) END AS phone_masked,
       CASE WHEN strpos(lower(trim(email)), '@') > 0
            THEN substr(lower(trim(email)), strpos(lower(trim(email)), '@') + 1) END AS email_domain,
       area_code, updated_ts
FROM patient_records WHERE source_system <> 'helpline'
"""

PATIENT_ATTRIBUTES_SQL = """
SELECT p.patient_id, p.birth_year, p.gender, p.area_code, a.region, p.source_count
FROM (
  SELECT patient_id,
         CAST(year(arg_max(birth_date, (updated_ts, record_id)) FILTER (WHERE birth_date IS NOT NULL)) AS INTEGER)
           AS birth_year,
         CASE WHEN upper(trim(arg_max(gender, (updated_ts, record_id)) FILTER (WHERE gender IS NOT NULL)))
                   IN ('F', 'FEMALE') THEN 'F'
              WHEN upper(trim(arg_max(gender, (updated_ts, record_id)) FILTER (WHERE gender IS NOT NULL)))
                   IN ('M', 'MALE') THEN 'M'
              WHEN upper(trim(arg_max(gender, (updated_ts, record_id)) FILTER (WHERE gender IS NOT NULL))) = 'X' THEN 'X'
              WHEN arg_max(gender, (updated_ts, record_id)) FILTER (WHERE gender IS NOT NULL) IS NOT NULL THEN 'U'
         END AS gender,
         upper(trim(arg_max(area_code, (updated_ts, record_id)) FILTER (WHERE area_code IS NOT NULL))) AS area_code,
         CAST(count(DISTINCT source_system) AS INTEGER) AS source_count
  FROM patient_records WHERE patient_id IS NOT NULL GROUP BY patient_id
) p LEFT JOIN area_context a ON a.area_code = p.area_code
"""


def patient_master_sql(secret: str = "demo-secret") -> str:
    return f"""
SELECT sha256('{secret}:' || patient_id) AS patient_token, birth_year, gender, area_code, region, source_count
FROM ({PATIENT_ATTRIBUTES_SQL})
"""


AREA_INDEX_SQL = """
WITH r AS (
  SELECT area_code, region,
    CASE WHEN unemployment_rate IS NOT NULL THEN
      CASE WHEN count(unemployment_rate) OVER () = 1 THEN 0.0 ELSE
        (rank() OVER (ORDER BY unemployment_rate ASC NULLS LAST) - 1) / (count(unemployment_rate) OVER () - 1) END END
      AS pu,
    CASE WHEN access_index IS NOT NULL THEN
      CASE WHEN count(access_index) OVER () = 1 THEN 0.0 ELSE
        (rank() OVER (ORDER BY access_index DESC NULLS LAST) - 1) / (count(access_index) OVER () - 1) END END AS pa,
    CASE WHEN income_index IS NOT NULL THEN
      CASE WHEN count(income_index) OVER () = 1 THEN 0.0 ELSE
        (rank() OVER (ORDER BY income_index DESC NULLS LAST) - 1) / (count(income_index) OVER () - 1) END END AS pi
  FROM area_context
)
SELECT area_code, region,
  CASE WHEN pu IS NULL AND pa IS NULL AND pi IS NULL THEN NULL
       ELSE (coalesce(pu, 0) + coalesce(pa, 0) + coalesce(pi, 0))
            / ((pu IS NOT NULL)::INT + (pa IS NOT NULL)::INT + (pi IS NOT NULL)::INT) END AS vulnerability_index
FROM r
"""

AREA_VULNERABILITY_SQL = f"""
SELECT i.area_code, i.region, i.vulnerability_index,
       (SELECT count(*) FROM ({PATIENT_ATTRIBUTES_SQL}) p WHERE p.area_code = i.area_code) AS patients
FROM ({AREA_INDEX_SQL}) i
"""


def deidentified_timeline_sql(secret: str = "demo-secret") -> str:
    """Patient journeys without helpline contacts, under tokens."""
    return f"""
SELECT sha256('{secret}:' || j.patient_id) AS patient_token,
       CAST(row_number() OVER (PARTITION BY j.patient_id ORDER BY j.seq) AS INTEGER) AS seq,
       j.event_ts, j.kind, j.detail, a.birth_year, a.gender, a.region
FROM ({PATIENT_JOURNEY_SQL}) j LEFT JOIN ({PATIENT_ATTRIBUTES_SQL}) a ON a.patient_id = j.patient_id
WHERE j.kind <> 'contact'
"""
