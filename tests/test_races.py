"""Race results and undercuts, against SQL and on laps made up for the tests."""

import pytest

from pitwall.operators import races
from pitwall.plans import analytics

from conftest import check_against_sql


@pytest.mark.parametrize("job, sql", [
    (analytics.race_results, races.RACE_RESULTS_SQL),
    (analytics.undercut_outcomes, races.UNDERCUT_OUTCOMES_SQL),
])
def test_matches_sql(spark, sf01, job, sql):
    assert check_against_sql(job(spark, sf01), sf01, sql)


SILVER = "race_year int, race_round int, session string, driver string, lap_number int, lap_time_ms long, record_id string, event_timestamp int"
STOPS = "race_year long, race_round long, session string, driver string, in_lap long"


def _silver(spark, laps):
    return spark.createDataFrame([(2024, 1, "R", d, n, ms, f"{d}{n}{ms}", ms) for d, n, ms in laps], SILVER)


def test_lost_laps_cost_their_median(spark):
    # BBB lost lap 2, AAA's code came with a tab once, CCC and DDD tie a lap down, and lap 3 of AAA was corrected.
    laps = [("AAA", 1, 100), ("\tAAA", 2, 100), ("AAA", 3, 90), ("AAA", 3, 101), ("BBB", 1, 100), ("BBB", 3, 104),
            ("CCC", 1, 90), ("CCC", 2, 90), ("DDD", 1, 80), ("DDD", 2, 100)]
    got = {r.driver: tuple(r)[4:] for r in races.race_results(_silver(spark, laps)).collect()}
    assert got == {"AAA": (1, 3, 0, 301.0, 0, 0.0), "BBB": (2, 3, 1, 306.0, 0, 5.0), "CCC": (3, 2, 0, 180.0, 1, None), "DDD": (3, 2, 0, 180.0, 1, None)}


def test_undercut_needs_its_laps_and_no_other_stop(spark):
    laps = [("AAA", n, 100) for n in range(1, 9)] + [("BBB", n, 99 if n < 3 else 103) for n in range(1, 9)] + [("CCC", n, 100) for n in (1, 2, 8)]
    stops = [(2024, 1, "R", d, n) for d, n in [("aaa ", 3), ("AAA", 3), ("BBB", 4), ("CCC", 5), ("DDD", 9), ("DDD", 11)]]
    found = races.undercut_outcomes(_silver(spark, laps), spark.createDataFrame(stops, STOPS)).collect()
    got = {(r.driver, r.rival, r.rival_in_lap): tuple(r)[7:] for r in found}
    assert got == {
        ("AAA", "BBB", 4): (2, 9, True), ("AAA", "CCC", 5): (0, None, None), ("BBB", "CCC", 5): (-2, None, None),
        # DDD has no lap, and its second stop follows too soon on the first to be compared.
        ("AAA", "DDD", 9): (None, None, None), ("BBB", "DDD", 9): (None, None, None), ("CCC", "DDD", 9): (None, None, None),
    }
