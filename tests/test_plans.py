"""Physical plan shape: broadcasts, one shuffle for gold, pushed filters, no Python nodes."""

from __future__ import annotations

import logging

from incident_lake import jobs
from incident_lake.plans import gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_gold_broadcasts_dimensions_and_shuffles_once(spark, small_dir):
    logging.disable(logging.WARNING)
    g = jobs.gold_cells(spark, small_dir)
    plan = _formatted(g)
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin LeftOuter") == 2
    assert "SortMergeJoin" not in plan
    # The inner join's streamed side: the partial cells of the crash lines.
    crash_side = tree.split("BroadcastHashJoin")[2].split("BroadcastExchange")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(crash_date)]" in plan
    assert crash_side.count("HashAggregate") == 2 and crash_side.count("Exchange") == 1


def test_crash_side_has_one_exchange(spark, small_dir):
    logging.disable(logging.WARNING)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        g = jobs.gold_cells(spark, small_dir)
        tree = _plan(g)
        # Exchanges: one for the crash side; the holiday distinct and the
        # broadcast of each dimension are the others.
        hash_exchanges = tree.count("Exchange hashpartitioning")
        assert hash_exchanges == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_report_reads_only_needed_columns(spark, small_dir):
    logging.disable(logging.WARNING)
    plan = _formatted(jobs.borough_severity(spark, small_dir))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<crash_date")][0]
    assert "contributing_factor_vehicle_1" not in scan and "off_street_name" not in scan


def test_day_and_id_audits_scan_the_crashes_once(spark, small_dir):
    logging.disable(logging.WARNING)
    for job in (jobs.collision_duplicate_audit, jobs.holiday_lift):
        tree = _formatted(job(spark, small_dir)).split("\n\n")[0]
        scans = [line for line in _formatted(job(spark, small_dir)).splitlines() if "crash_date" in line and "ReadSchema" in line]
        assert len(scans) == 1 and tree.count("Exchange hashpartitioning") <= 8


def test_building_gold_starts_no_job(spark, small_dir):
    logging.disable(logging.WARNING)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("gold-plan", "gold plan")
    jobs.gold_cells(spark, small_dir)
    jobs.enrich_collisions(spark, small_dir)
    assert not tracker.getJobIdsForGroup("gold-plan")
