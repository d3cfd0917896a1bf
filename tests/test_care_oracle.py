"""Clinical cleaning and measures agree with their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from lakeshore.plans import care as c
from lakeshore.plans import care_sql as q

from compare import assert_same_rows, duck

CASES = [
    ("clean_screenings", c.clean_screenings_query, q.CLEAN_SCREENINGS_SQL),
    ("refine_appointments", c.refine_appointments_query, q.REFINE_APPOINTMENTS_SQL),
    ("refine_sessions", c.refine_sessions_query, q.REFINE_SESSIONS_SQL),
    ("refine_medication", c.refine_medication_query, q.REFINE_MEDICATION_SQL),
    ("refine_helpline", c.refine_helpline_query, q.REFINE_HELPLINE_SQL),
    ("screening_expectations", c.screening_expectations_query, q.SCREENING_EXPECTATIONS_SQL),
    ("daily_snapshot", c.daily_snapshot_query, q.daily_snapshot_sql()),
    ("score_deltas", c.score_deltas_query, q.score_deltas_sql()),
    ("no_show_ratio", c.no_show_ratio_query, q.NO_SHOW_RATIO_SQL),
    ("no_show_hotspots", c.no_show_hotspots_query, q.NO_SHOW_HOTSPOTS_SQL),
    ("access_kpis", c.access_kpis_query, q.ACCESS_KPIS_SQL),
    ("wait_time_percentiles", c.wait_time_percentiles_query, q.WAIT_TIME_PERCENTILES_SQL),
    ("visit_regularity", c.visit_regularity_query, q.VISIT_REGULARITY_SQL),
    ("refill_gaps", c.refill_gaps_query, q.REFILL_GAPS_SQL),
    ("refill_gap_trend", c.refill_gap_trend_query, q.REFILL_GAP_TREND_SQL),
    ("contact_spike", c.contact_spike_query, q.CONTACT_SPIKE_SQL),
    ("intervention_lift", c.intervention_lift_query, q.INTERVENTION_LIFT_SQL),
    ("patient_journey", c.patient_journey_query, q.PATIENT_JOURNEY_SQL),
]


@pytest.mark.parametrize("folder", ["tiny", "small", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)
