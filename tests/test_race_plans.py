"""The recommended race strategy against made-up races whose lap times follow known rules."""

from itertools import product

import numpy as np
import pytest

from pitwall.operators import race_plans

#: Made-up truth: ms over the driver's base lap, and ms of wear per lap.
OFFSET, WEAR = {"SOFT": 0, "MEDIUM": 500, "HARD": 900}, {"SOFT": 120, "MEDIUM": 60, "HARD": 30}
LAPS, PIT_LOSS, FUEL = 40, 20_000, -25


def _race_ms(base, stints):
    """Time of a race with these compounds and stint lengths."""
    wear = sum(n * OFFSET[c] + WEAR[c] * n * (n - 1) / 2 for c, n in stints)
    return LAPS * base + wear + FUEL * LAPS * (LAPS + 1) / 2 + PIT_LOSS * (len(stints) - 1)


@pytest.fixture(scope="module")
def races(spark):
    plans = [("SOFT", 12, "HARD"), ("MEDIUM", 20, "HARD"), ("HARD", 28, "SOFT"), ("MEDIUM", 17, "SOFT"), ("SOFT", 25, "MEDIUM"), ("HARD", 33, "MEDIUM")]
    laps, stops = [], []
    for rnd in (1, 2):
        for d, (first, stop, second) in enumerate(plans):
            stops.append((2024, rnd, "R", f"D{d}X", stop))
            for lap in range(1, LAPS + 1):
                tire, age = (first, lap - 1) if lap <= stop else (second, lap - stop - 1)
                ms = 90_000 + 100 * d + OFFSET[tire] + WEAR[tire] * age + FUEL * lap + (PIT_LOSS // 2 if lap in (stop, stop + 1) else 0)
                laps.append((f"{rnd}-{d}-{lap}", 2024, rnd, "R", f"D{d}X", lap, ms, tire))
    silver = spark.createDataFrame(laps, "record_id string, race_year int, race_round int, session string, driver string, lap_number int, lap_time_ms long, tire_compound string")
    silver = silver.selectExpr("*", "timestamp'2024-01-01' AS event_timestamp")
    pit = spark.createDataFrame(stops + stops[:2] + [(2024, 1, "R", "D0X", None)], "race_year long, race_round long, session string, driver string, in_lap long")
    rows = [(2024, 1, "R", "Ring", LAPS), (2024, 1, "R", "Ring", LAPS), (2024, 2, "R", None, LAPS), (2024, 3, "R", "Never raced", 50)]
    calendar = spark.createDataFrame(rows, "race_year int, race_round int, session string, circuit string, scheduled_laps int")
    return silver, pit, calendar.selectExpr("*", "timestamp'2024-01-01' AS session_start")


def test_finds_the_fastest_strategy(races):
    out = race_plans.best_race_strategies(*races).collect()
    assert [r.circuit for r in out] == ["Ring"]
    names, stops = out[0].strategy.split("-"), out[0].stop_laps
    lengths = np.diff([0, *stops, LAPS]).tolist()
    longest = {"SOFT": 25, "MEDIUM": 20, "HARD": 33}    # stints in the races above
    plans = [((a, n), (b, LAPS - n)) for a, b in product(OFFSET, OFFSET) if a != b for n in range(1, LAPS)]
    best = min(_race_ms(90_000, p) for p in plans if all(n <= longest[c] for c, n in p))
    assert _race_ms(90_000, list(zip(names, lengths))) == best
    assert abs(out[0].expected_race_ms - best) < 0.005 * best


def test_no_races_no_strategy(races):
    silver, pit, calendar = races
    assert race_plans.best_race_strategies(silver.limit(0), pit, calendar).count() == 0


def test_split_matches_trying_all():
    rng = np.random.default_rng(3)
    costs = [np.where(np.arange(13) > 0, rng.random(13) * 9, np.inf) for _ in range(3)]
    total, lengths = race_plans.fastest_split(costs, 12)
    want = min(costs[0][a] + costs[1][b] + costs[2][12 - a - b] for a in range(1, 11) for b in range(1, 12 - a))
    assert sum(lengths) == 12 and np.isclose(total, want) and np.isclose(sum(c[n] for c, n in zip(costs, lengths)), want)


def test_covers_every_raced_circuit(spark, sf01):
    from pitwall.plans import analytics

    out = analytics.best_race_strategy(spark, sf01).collect()
    assert out and len({r.circuit for r in out}) == len(out)
    assert all(r.strategy is None or len(r.stop_laps) == r.strategy.count("-") and 0 < r.stop_laps[0] and r.stop_laps[-1] < r.race_laps for r in out)
