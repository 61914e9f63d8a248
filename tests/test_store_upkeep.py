"""Bronze from raw files, compaction of the store, runs on a shared topic and gold releases."""

import json

import pytest
from pyspark.sql import functions as F

from pitwall.operators import gold
from pitwall.operators.bronze import SUPERSEDED_SHARDS_SQL, land_messages
from pitwall.operators.quality import DataQualityError
from pitwall.operators.silver import build_silver
from pitwall.plans import incremental, layers
from pitwall.plans.common import bronze_rows, silver_laps
from pitwall.plans.pipeline import PipelinePaths, backfill_by_season, run_lap_timing_end_to_end, run_pipeline
from pitwall.sources import releases
from pitwall.sources.tables import read_table


def _rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


def test_silver_from_files_with_broken_lines(spark, sf001, tmp_path):
    rows = [r.asDict() for r in bronze_rows(spark, sf001).limit(400).collect()]
    want = spark.createDataFrame(rows, bronze_rows(spark, sf001).schema)
    for n, r in enumerate(rows):
        run = r.pop("run_id")
        name = f"laps.ndjson.session-{n % 3}.driver-D{n % 5}{'.run-' + run if run else ''}.ndjson"
        with open(tmp_path / name, "a") as f:
            # Lines damaged for the test: cut off, blank, no object, with a field that is not known.
            f.write(json.dumps(r | {"note": "x"}) + "\n" + json.dumps(r)[:-9] + "\n\n  \n7\nnull\n")
    whole = "".join(json.dumps(r | {"record_id": "stray"}) + "\n" for r in rows)
    for stray in ("laps.ndjson", "laps.ndjson.session-R.driver-A.ndjson.bak", "notes.session-R.driver-A.ndjson"):
        (tmp_path / stray).write_text(whole)
    got = layers.silver_from_shard_files(spark, str(tmp_path))
    columns = ["record_id", "race_year", "session", "driver", "lap_number", "lap_time_ms"]
    assert _rows(got, *columns) == _rows(build_silver(want), *columns) and got.count() > 100


def test_runs_land_their_own_messages(spark, sf001, tmp_path):
    runs = backfill_by_season(spark, sf001, str(tmp_path / "root")).orderBy("run_id").collect()
    total = 0
    for r in runs:
        total += r.messages
        assert r.messages == r.landed_rows > 0 and r.bronze_rows == total
    assert len(runs) > 1 and [r.race_year for r in runs] == sorted(r.race_year for r in runs)
    pace = releases.read_release(spark, PipelinePaths(str(tmp_path / "root")).gold, ["driver_pace"])["driver_pace"]
    rounded = lambda f: _rows(f, "race_year", "race_round", "session", "driver", "fastest_lap_ms", "laps_completed", F.round("avg_lap_time_ms", 3))
    assert rounded(pace) == rounded(run_lap_timing_end_to_end(spark, sf001))


def test_quality_limits_keep_gold_as_it_was(spark, sf001, tmp_path):
    source = read_table(spark, sf001, "lap_source").limit(50)
    root = str(tmp_path / "root")
    run_pipeline(spark, source, root, "a")
    with pytest.raises(DataQualityError):
        run_pipeline(spark, source, root, "b", thresholds={"repeated_record_id": 0})
    assert releases.current_release(spark, PipelinePaths(root).gold) == 1


def test_releases_become_current_whole(spark, sf001, tmp_path, monkeypatch):
    root, silver = str(tmp_path / "gold"), silver_laps(spark, sf001)
    names = list(gold.GOLD_TABLES)
    count = lambda release=None: [t.count() for t in releases.read_release(spark, root, names, release).values()]
    assert releases.current_release(spark, root) is None
    releases.publish_release(spark, gold.build_gold(silver.where("session = 'R'")), root)
    first = count()
    # Break off between the second and the third table.
    tables = gold.build_gold(silver)
    with pytest.raises(AttributeError):
        releases.publish_release(spark, tables | {names[-1]: None}, root)
    assert count() == first and releases.current_release(spark, root) == 1
    assert releases.publish_release(spark, tables, root) == 2 and count() != first
    releases.restore_release(spark, root, 1)
    assert count() == first and count(2) != first
    with pytest.raises(ValueError):
        releases.restore_release(spark, root, 9)


def test_release_report(spark, sf001):
    found = incremental.publish_gold_releases(spark, sf001).collect()
    counts = {r.table_name: r.row_count for r in layers.build_gold_tables(spark, sf001).collect()}
    assert {r.table_name: r.row_count for r in found if r.is_current} == counts
    assert sorted((r.release, r.is_current) for r in found) == [(1, False)] * 3 + [(2, True)] * 3
