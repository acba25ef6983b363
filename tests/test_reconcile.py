"""Test reconciling stored partitions with later downloads. Some files are deliberately corrupted."""

import pytest

from lanetally.cli import main
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.reconcile import (
    mend_stale_days,
    reconcile,
    reload_stale_days,
    stale_loaded_days,
    stale_rows,
)
from lanetally.plans.refresh import refresh_facts
from lanetally.plans.summaries import update_summaries
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import AMBER_TIME_REJECTS, FACT_TABLES, TRAFFIC_COUNTS
from tests.builders import amber, at, jan, passes, workbook
from tests.comparison import collect_sorted_rows
from tests.test_nightly_cost import corrupt_data_pages

LATER_FETCH = {"fetched_at": at(40)}


def test_detects_and_reloads_stale_partitions_without_reading_others(
    spark, land, store
):
    landing_dir = land(
        vehicle_passes=[
            *(passes(1, jan(day), 5) for day in (1, 2, 3, 11)),
            passes(2, jan(1), 9, **LATER_FETCH),
            passes(1, jan(2), 6, **LATER_FETCH),
            passes(1, jan(4), 5, **LATER_FETCH),
            passes(1, jan(11), 5, **LATER_FETCH),
            # Two cameras swap counts, leaving the daily total unchanged.
            passes(2, jan(3), 7),
            passes(1, jan(3), 7, **LATER_FETCH),
            passes(2, jan(3), 5, **LATER_FETCH),
        ],
        amber_rejects=[
            *(
                amber(event, at(day))
                for event, day in ((1, 5), (2, 6), (3, 7), (4, 12))
            ),
            amber(1, at(6), **LATER_FETCH),
            amber(3, at(7, 9), **LATER_FETCH),
        ],
        officer_workbooks=[
            workbook(reasons=["Dark\t1\t\t1"]),
            workbook(reasons=["Dark\t\t1\t1"], **LATER_FETCH),
            workbook(reasons=["Dark\t\t\t"], report_date=jan(13)),
            workbook(reasons=["Dark\t\t\t"], report_date=jan(13), **LATER_FETCH),
        ],
    )
    landing = LandingZone(spark, landing_dir)
    refresh_facts(landing.fetched_before(jan(32)), store, ALL_DATES)
    update_summaries(store, *FACT_TABLES)
    corrupt_data_pages(store, days="2024-01-1?")
    commits = [store.open(table).commit() for table in FACT_TABLES]

    assert collect_sorted_rows(stale_loaded_days(spark, landing_dir, store.root)) == [
        ("amber_time_rejects", jan(5), 1, 0, 0, 1, 0, True),
        ("amber_time_rejects", jan(6), 1, 2, 1, 0, 0, True),
        ("amber_time_rejects", jan(7), 1, 1, 0, 0, 1, True),
        ("amber_time_rejects", jan(12), 1, 1, 0, 0, 0, False),
        ("rejections", jan(8), 1, 1, 0, 0, 1, True),
        ("rejections", jan(13), 1, 1, 0, 0, 0, False),
        ("traffic_counts", jan(1), 1, 2, 1, 0, 0, True),
        ("traffic_counts", jan(2), 1, 1, 0, 0, 1, True),
        ("traffic_counts", jan(3), 2, 2, 0, 0, 2, True),
        ("traffic_counts", jan(11), 1, 1, 0, 0, 0, False),
    ]
    stale_df = stale_rows(spark, landing_dir, store.root, DateWindow(jan(2), jan(7)))
    assert collect_sorted_rows(
        stale_df, "date", "row_key", "change", "changed_columns"
    ) == [
        (jan(2), "1|2024-01-02", "changed", "count"),
        (jan(3), "1|2024-01-03", "changed", "count"),
        (jan(3), "2|2024-01-03", "changed", "count"),
        (jan(5), "1", "moved", None),
        (jan(6), "1", "late", None),
        (jan(7), "3", "changed", "violation_date"),
    ]
    assert [store.open(table).commit() for table in FACT_TABLES] == commits

    reconciled_df = reconcile(
        landing.without("speed_portal"), store, DateWindow(jan(3), jan(5))
    )
    assert collect_sorted_rows(reconciled_df, "table_name", "date") == [
        ("amber_time_rejects", jan(5))
    ]

    main(["reconcile", landing_dir, store.root, "--reload"], spark)
    assert not any(day.stale for day in reconcile(landing, store).collect())
    assert jan(4) in store.open(TRAFFIC_COUNTS).commit().days


def test_reload_handles_rows_moved_out_of_window_without_restoring_old_versions(
    spark, land, store
):
    landing_dir = land(
        amber_rejects=[
            *(
                amber(event, at(day))
                for event, day in ((1, 5), (2, 5), (3, 5), (6, 25))
            ),
            # Event 3 moved from January 5 before the initial load, and event 4 was never stored.
            amber(3, at(6), fetched_at=at(30)),
            amber(1, at(20), **LATER_FETCH),
            amber(4, at(5), **LATER_FETCH),
            amber(4, at(15), fetched_at=at(41)),
            amber(5, at(20), **LATER_FETCH),
            amber(6, at(25, 9), **LATER_FETCH),
        ]
    )
    landing = LandingZone(spark, landing_dir)
    window = DateWindow(jan(5), jan(6))
    refresh_facts(landing.fetched_before(jan(32)), store, ALL_DATES)

    result_df = mend_stale_days(spark, landing_dir, store.root, window)
    assert collect_sorted_rows(
        result_df, "date", "rows_before", "rows_after", "rewritten"
    ) == [
        (jan(5), 2, 1, True),
        (jan(6), 1, 1, False),
        (jan(20), 0, 2, True),
        (jan(25), 1, 1, False),
    ]
    assert collect_sorted_rows(store.read(AMBER_TIME_REJECTS), "event_number") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(reconcile(landing, store, window), "stale") == [
        (False,),
        (False,),
    ]


def test_rejects_store_without_fact_tables(spark, land, store):
    with pytest.raises(FileNotFoundError, match="no fact table"):
        stale_loaded_days(spark, land(), store.root)


def test_repair_reads_unchanged_partition_only_for_initial_totals(
    spark, land, store, monkeypatch
):
    counts = [
        passes(1, jan(1), 5),
        passes(1, jan(11), 5),
        passes(1, jan(1), 6, **LATER_FETCH),
    ]
    landing_dir = land(vehicle_passes=counts)
    refresh_facts(
        LandingZone(spark, landing_dir).fetched_before(jan(32)), store, ALL_DATES
    )

    def corrupt_then_reload(*args) -> None:
        corrupt_data_pages(store, days="2024-01-1?")
        reload_stale_days(*args)

    monkeypatch.setattr(
        "lanetally.plans.reconcile.reload_stale_days", corrupt_then_reload
    )
    result_df = mend_stale_days(spark, landing_dir, store.root)
    assert collect_sorted_rows(
        result_df, "date", "total_before", "total_after", "rewritten"
    ) == [
        (jan(1), 5, 6, True),
        (jan(11), 5, 5, False),
    ]
