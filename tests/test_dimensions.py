"""Dimension joins against their SQL statements."""

import pytest

from pitwall.operators import dimensions as dim
from pitwall.plans import dimensions as jobs

from conftest import check_against_sql


@pytest.mark.parametrize("job, sql", [
    (jobs.enrich_driver_pace, dim.ENRICH_DRIVER_PACE_SQL),
    (jobs.calendar_coverage, dim.CALENDAR_COVERAGE_SQL),
    (jobs.driver_dimension_gaps, dim.DRIVER_DIMENSION_GAPS_SQL),
    (jobs.race_distance_check, dim.RACE_DISTANCE_CHECK_SQL),
    (jobs.teammate_pace_gaps, dim.TEAMMATE_PACE_GAPS_SQL),
    (jobs.circuit_pace_trends, dim.CIRCUIT_PACE_TRENDS_SQL),
    (jobs.lap_record_progression, dim.LAP_RECORD_PROGRESSION_SQL),
    (jobs.driver_head_to_head, dim.DRIVER_HEAD_TO_HEAD_SQL),
])
def test_matches_sql(spark, sf01, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)
