"""Laps that silver rejected and that can be repaired."""

from pitwall.operators.silver import REPAIRED_LAPS_SQL
from pitwall.plans import incremental
from pitwall.plans.common import bronze_rows

from conftest import check_against_sql


def test_repaired_laps_join_silver_once(spark, sf01, tmp_path):
    added = incremental.repair_rejected_laps(spark, sf01, str(tmp_path))
    rows = check_against_sql(added, sf01, REPAIRED_LAPS_SQL)
    assert {name for r in rows for name in r[-1]} == {"event_timestamp", "lap_time_ms", "record_id"}
    silver = incremental.read_silver_table(spark, str(tmp_path / "silver"))
    assert silver.count() == silver.select("record_id").distinct().count() > len(rows)
    assert incremental.repair_silver(spark, bronze_rows(spark, sf01), str(tmp_path / "silver")).isEmpty()
