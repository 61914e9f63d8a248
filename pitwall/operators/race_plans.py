"""The fastest tire strategy for a race at each circuit, learned from past races.

Lap times follow a linear model: compound, wear per lap on each compound, and the
trend over the race as cars get lighter, beside an effect of each driver in each race.
The driver effect drops out by taking differences from the driver's own means.  What
remains is a handful of sums per circuit, added up by grouped aggregation; from there
a circuit is one row, and its best strategy is searched among all splits of the race.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from pitwall.operators.ordered import with_group_aggregates
from pitwall.operators.sessions import counted_laps
from pitwall.operators.strategy import distinct_stops, laps_by_stint, stint_pit_loss
from pitwall.schemas import DRIVER_KEY, SESSION_KEY
from pitwall.sources.tables import stage

#: Compounds of a dry race, from the softest.
DRY = ("SOFT", "MEDIUM", "HARD")
#: Explaining columns of the model; they explain ``pace``, the lap time over the circuit's median.
TERMS = ("is_medium", "is_hard", "age_soft", "age_medium", "age_hard", "lap_number")


def racing_laps(silver: DataFrame, pit_stops: DataFrame, slowest: float = 1.07) -> DataFrame:
    """Laps of past races on dry tires with their ``age`` in the stint.  Laps into and out of
    the pit lane are left out, and so are those slower than ``slowest`` times the driver's
    median, which tell of traffic and incidents."""
    stops = distinct_stops(pit_stops.where("session = 'R'"))
    races = counted_laps(silver.where("session = 'R' AND race_year IS NOT NULL AND race_round IS NOT NULL"))
    # Laps are joined with figures of their own groups from here on, each time read twice.
    laps = stage(laps_by_stint(races, stops), "race-laps")
    laps = with_group_aggregates(laps, [*DRIVER_KEY, "stint"], {"first": F.min("lap_number")})
    pit_laps = stops.select(*DRIVER_KEY, F.explode(F.array(F.col("in_lap"), F.col("in_lap") + 1)).alias("lap_number"))
    laps = laps.join(pit_laps.distinct(), [*DRIVER_KEY, "lap_number"], "left_anti").where(F.col("tire_compound").isin(*DRY))
    laps = with_group_aggregates(laps, DRIVER_KEY, {"median_ms": F.percentile_approx("lap_time_ms", 0.5, 10000)})
    return laps.withColumn("age", F.col("lap_number") - F.col("first")).where(F.col("lap_time_ms") <= slowest * F.col("median_ms"))


def circuit_sums(laps: DataFrame) -> DataFrame:
    """Per circuit the number of ``laps``, the median lap, the means of all columns of the
    model and the sums of their products, as differences from each driver's means."""
    age = {f"age_{c.lower()}": F.when(F.col("tire_compound") == c, F.col("age")).otherwise(0).cast("double") for c in DRY}
    laps = with_group_aggregates(laps, ["circuit"], {"lap_ms": F.percentile_approx("lap_time_ms", 0.5, 10000)})
    laps = laps.withColumns({"pace": F.col("lap_time_ms") / F.col("lap_ms"), "is_medium": (F.col("tire_compound") == "MEDIUM").cast("double"), "is_hard": (F.col("tire_compound") == "HARD").cast("double"),
                             **age, "lap_number": F.col("lap_number").cast("double")})
    columns = [*TERMS, "pace"]
    laps = with_group_aggregates(laps, DRIVER_KEY, {f"mean_{c}": F.avg(c) for c in columns})
    own = [F.col(c) - F.col(f"mean_{c}") for c in columns]
    return laps.groupBy("circuit").agg(
        F.count(F.lit(1)).alias("laps"), F.first("lap_ms").alias("lap_ms"),
        F.array(*(F.avg(c) for c in columns)).alias("means"), F.array(*(F.sum(a * b) for a in own for b in own)).alias("products"))


def fastest_split(costs: list[np.ndarray], laps: int) -> tuple[float, list[int]]:
    """The least total cost of ``laps`` laps in one stint per entry of ``costs``, which
    holds the cost of a stint by its length, and the lengths of the stints."""
    best, chosen = costs[0], []
    lengths = np.arange(laps + 1)
    before = lengths[:, None] - lengths[None, :]
    for cost in costs[1:]:
        total = np.where(before >= 0, best[before], np.inf) + cost[None, :]
        chosen.append(total.argmin(axis=1))
        best = total.min(axis=1)
    left, stints = laps, []
    for lengths_by_end in reversed(chosen):
        stints.append(int(lengths_by_end[left]))
        left -= stints[-1]
    return float(best[laps]), [left, *reversed(stints)]


def fastest_plan(weights: np.ndarray, means: np.ndarray, race_laps: int, longest: list[int], pit_loss: float, max_stops: int) -> tuple[float, list[str], list[int]] | None:
    """Expected race time in median laps, compounds and laps of the stops of the fastest
    strategy; None if no strategy covers the distance."""
    n = np.arange(race_laps + 1)
    level = means[-1] - weights @ means[:-1]
    costs = []
    for i, most in enumerate(longest):
        cost = n * (level + (weights[i - 1] if i else 0.0)) + weights[2 + i] * n * (n - 1) / 2
        costs.append(np.where((n >= 1) & (n <= most), cost, np.inf))
    found = None
    for stints in range(2, max_stops + 2):
        for compounds in combinations_with_replacement(range(len(DRY)), stints):
            if compounds[0] == compounds[-1]:
                continue
            total, lengths = fastest_split([costs[c] for c in compounds], race_laps)
            total += (stints - 1) * pit_loss + weights[-1] * race_laps * (race_laps + 1) / 2
            if np.isfinite(total) and (found is None or total < found[0]):
                found = total, [DRY[c] for c in compounds], np.cumsum(lengths[:-1]).tolist()
    return found


def best_race_strategies(silver: DataFrame, pit_stops: DataFrame, race_sessions: DataFrame, max_stops: int = 3, strength: int = 500) -> DataFrame:
    """Per circuit with a known race distance and past races on dry tires: the fastest
    ``strategy`` (compounds), its ``stop_laps`` and ``expected_race_ms``, and the past
    ``laps`` it was learned from.

    A strategy has 1 to ``max_stops`` stops and, as the rules ask, two compounds or more.
    No stint is longer than the longest ever driven on its compound.  In this model the
    order of the stints doesn't change the race time; the softest comes first.  A circuit
    is fitted as if it had ``strength`` further laps of the average of all circuits, which
    also stand in for compounds never raced there.  Where no strategy covers the distance,
    the result is null.  ``silver`` is read several times, so it should be a stored table."""
    calendar = race_sessions.where("session = 'R' AND circuit IS NOT NULL").dropDuplicates(SESSION_KEY)
    circuits = calendar.select(*SESSION_KEY, "circuit")
    distance = calendar.where("scheduled_laps > 0").groupBy("circuit").agg(F.max_by("scheduled_laps", F.struct("session_start", "scheduled_laps")).alias("race_laps"))
    laps = stage(racing_laps(silver, pit_stops).join(circuits, SESSION_KEY), "racing-laps")
    sums = stage(circuit_sums(laps), "circuit-sums")
    losses = stint_pit_loss(silver.where("session = 'R'"), pit_stops.where("session = 'R'")).where("pit_loss_ms IS NOT NULL")
    losses = stage(losses.join(circuits, SESSION_KEY), "pit-losses")
    loss = losses.groupBy("circuit").agg(F.percentile_approx("pit_loss_ms", 0.5, 10000).alias("pit_loss_ms"))

    # One row of a few numbers for all circuits together.
    size = (len(TERMS) + 1) ** 2
    everywhere = sums.agg(F.sum("laps").alias("laps"), *(F.sum(F.col("products")[i]).alias(f"p{i}") for i in range(size))).first()
    average = np.array([everywhere[f"p{i}"] or 0.0 for i in range(size)]) / (everywhere["laps"] or 1)
    ages = laps.agg(*(F.max(F.when(F.col("tire_compound") == c, F.col("age") + 1)).alias(c) for c in DRY)).first()
    longest = [ages[c] or 0 for c in DRY]
    usual_loss = losses.agg(F.percentile_approx("pit_loss_ms", 0.5, 10000)).first()[0] or 0.0

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                products = (np.array(r.products) + strength * average).reshape(len(TERMS) + 1, -1)
                weights = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0]
                found = fastest_plan(weights, np.array(r.means), int(r.race_laps), longest, r.pit_loss_ms / r.lap_ms, max_stops)
                time, compounds, stops = found or (None, None, None)
                rows.append((r.circuit, r.race_laps, compounds and "-".join(compounds), stops, time and time * r.lap_ms, r.laps))
            yield pd.DataFrame(rows, columns=["circuit", "race_laps", "strategy", "stop_laps", "expected_race_ms", "laps"])

    known = sums.join(distance, "circuit").join(loss, "circuit", "left").withColumn("pit_loss_ms", F.coalesce("pit_loss_ms", F.lit(usual_loss)).cast("double"))
    return known.mapInPandas(plan, "circuit string, race_laps int, strategy string, stop_laps array<int>, expected_race_ms double, laps long")
