"""Session analytics against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators import laps, sessions
from pitwall.plans import analytics

from conftest import check_against_sql


@pytest.mark.parametrize("job, sql", [
    (analytics.session_fastest_laps, sessions.SESSION_FASTEST_LAPS_SQL),
    (analytics.lap_positions, sessions.LAP_POSITIONS_SQL),
    (analytics.theoretical_best_laps, sessions.THEORETICAL_BEST_LAPS_SQL),
    (analytics.fastest_sectors, sessions.FASTEST_SECTORS_SQL),
    (analytics.session_summary, sessions.SESSION_SUMMARY_SQL),
    (analytics.driver_season_summary, sessions.DRIVER_SEASON_SUMMARY_SQL),
    (analytics.compound_usage_share, sessions.COMPOUND_USAGE_SHARE_SQL),
    (analytics.lap_time_histogram, sessions.LAP_TIME_HISTOGRAM_SQL),
    (analytics.corrected_lap_report, sessions.CORRECTED_LAP_REPORT_SQL),
    (analytics.clean_driver_pace, sessions.CLEAN_DRIVER_PACE_SQL),
    (analytics.lap_completion_gaps, laps.LAP_COMPLETION_GAPS_SQL),
])
def test_matches_sql(spark, sf01, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


def test_ordered_scan_splits_groups_exactly(spark):
    # One long group spread over many chunks next to short ones, NULL keys included.
    rows = [(None if g == 2 else g, float(i), (i * 37) % 11 + 1, "AB"[(i // 3) % 2]) for g in (1, 2, 3) for i in range(g * 40)]
    df = spark.createDataFrame(rows, "g int, lap_number double, t long, c string")
    from pitwall.operators.ordered import ordered_scan
    out = ordered_scan(df, ["g"], [F.col("lap_number")], F.floor(F.col("lap_number") / 7),
                       total="t", minimum="t", previous=["c"], number=True).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    expect = {}
    for g, rs in by_group.items():
        rs.sort(key=lambda r: r[1])
        run, mn, prev = 0, None, None
        for i, r in enumerate(rs):
            run += r[2]
            expect[(g, r[1])] = (i + 1, run, mn, prev)
            mn = r[2] if mn is None else min(mn, r[2])
            prev = r[3]
    got = {(r.g, r.lap_number): (r._seq, r._run_total, r._min_before, r._prev_c) for r in out}
    assert got == expect


def test_positions_gained_and_stints_are_consistent(spark, sf001):
    pg = analytics.positions_gained(spark, sf001)
    pos = analytics.lap_positions(spark, sf001)
    assert pg.count() == pos.select("race_year", "race_round", "session", "driver").distinct().count()
    stints = analytics.tire_stints(spark, sf001)
    silver_rows = analytics.session_summary(spark, sf001).agg(F.sum("laps")).first()[0]
    assert stints.agg(F.sum("laps")).first()[0] == silver_rows


@pytest.mark.parametrize("job, sql", [
    (analytics.positions_gained, sessions.POSITIONS_GAINED_SQL),
    (analytics.personal_best_deltas, sessions.PERSONAL_BEST_DELTAS_SQL),
    (analytics.tire_stints, sessions.TIRE_STINTS_SQL),
    (analytics.stint_degradation, sessions.STINT_DEGRADATION_SQL),
    (analytics.sector_consistency, sessions.SECTOR_CONSISTENCY_SQL),
    (analytics.fuel_corrected_pace, sessions.FUEL_CORRECTED_PACE_SQL),
    (analytics.driver_consistency_ranking, sessions.DRIVER_CONSISTENCY_RANKING_SQL),
])
def test_ordered_analytics_match_sql(spark, sf01, job, sql):
    check_against_sql(job(spark, sf01), sf01, sql)


def test_segment_runs_across_chunks(spark):
    # Made-up groups: runs that cross chunk boundaries, NULL values, single rows.
    import random
    rnd = random.Random(5)
    rows = []
    for g in range(4):
        n = [1, 7, 60, 130][g]
        vals = []
        v = "A"
        for i in range(n):
            if rnd.random() < 0.25:
                v = rnd.choice(["A", "B", None])
            vals.append(v)
        rows += [(None if g == 1 else g, float(i), vals[i]) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, lap_number double, c string")
    from pitwall.operators.ordered import segment_runs
    for width in (1, 3, 10, 1000):
        out = segment_runs(df, ["g"], [F.col("lap_number")], F.floor(F.col("lap_number") / width), "c").collect()
        got = {(r.g, r.lap_number): (r._run, r._run_age, r._pos) for r in out}
        expect = {}
        groups = {}
        for r in rows:
            groups.setdefault(r[0], []).append(r)
        for g, rs in groups.items():
            rs.sort(key=lambda r: r[1])
            run, age = 0, 0
            for i, r in enumerate(rs):
                if i == 0 or rs[i - 1][2] != r[2]:
                    run, age = run + 1, 0
                else:
                    age += 1
                expect[(g, r[1])] = (run, age, i + 1)
        assert got == expect, width
