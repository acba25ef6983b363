"""Test which data loads and reports read. Files are deliberately corrupted so reading them fails."""

import os
import random
import re
from pathlib import Path

import pytest

from lanetally.catalog import discover_queries
from lanetally.period import DateWindow
from lanetally.plans import feeds, refresh
from lanetally.plans.cameras import CODES_WITHOUT_CAMERA
from lanetally.plans.loads import load_facts
from lanetally.plans.summaries import camera_months, day_totals, read_stored_activity
from lanetally.quality.loaded import thin_day_check
from lanetally.quarantine import Quarantine
from lanetally.reports.traffic import traffic_calendar
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import AMBER_TIME_REJECTS, CAM_LOCATIONS, FACT_TABLES
from tests import builders as made
from tests.awkward import EDGE_CASE_TABLES
from tests.builders import amber, at, write_landing_file, jan, ledger, passes
from tests.comparison import collect_sorted_rows

JANUARY = DateWindow(jan(1), jan(31))


def corrupt_data_pages(store, days: str = "*") -> None:
    """Zero the Parquet data pages of matching fact partitions, preserving footer statistics."""
    for table in FACT_TABLES:
        for file in Path(store.root, table.name, "data").glob(f"*/*={days}/*.parquet"):
            content = file.read_bytes()
            footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
            file.write_bytes(content[:4] + footer.rjust(len(content) - 4, b"\0"))
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_refresh_does_not_read_unchanged_partitions(spark, land, store):
    landing_dir = land(
        site_pages=[made.camera_page(1, "Elm St")],
        vehicle_passes=[passes(1, jan(1), 5), passes(1, jan(8), 6)],
        traffic_sheets=[made.traffic_sheet(jan(1), jan(3), ("VRW1", 1, "", 3))],
        location_summary=[made.summary("1 - Elm", 2)],
        ledger_lines=[ledger("1", "1/8/2024", "$5")],
        amber_rejects=[amber(1, at(8), location_code=9)],
    )
    initial_totals = collect_sorted_rows(
        refresh.full_refresh(spark, landing_dir, store.root, JANUARY)
    )
    corrupt_data_pages(store)
    assert (
        collect_sorted_rows(
            refresh.full_refresh(spark, landing_dir, store.root, JANUARY)
        )
        == initial_totals
    )

    write_landing_file(
        landing_dir, "vehicle_passes", [passes(1, jan(31), 7, line_id=3)]
    )
    write_landing_file(
        landing_dir,
        "traffic_sheets",
        [made.traffic_sheet(jan(2), jan(2), ("VRW1", 2), file_id=2)],
    )
    totals = collect_sorted_rows(
        refresh.full_refresh(spark, landing_dir, store.root, JANUARY)
    )
    assert ("traffic_counts", 6, jan(1), jan(31), 24) in totals

    pages_only_dir = land(site_pages=[made.camera_page(1, "Elm St")])
    cameras_df = refresh.load_camera_locations(spark, pages_only_dir, store.root)
    assert collect_sorted_rows(cameras_df, "last_record") == [(jan(31),)]
    assert collect_sorted_rows(store.read(CODES_WITHOUT_CAMERA)) == [
        ("amber_time_rejects", "9", jan(8), jan(8)),
        ("traffic_counts", "VRW1", jan(1), jan(3)),
    ]

    assert refresh.dates_to_process(spark, store.root).count() == 5 * 90 - 8
    assert thin_day_check(spark, store.root).filter("status = 'thin'").count() == 7
    calendar_df = traffic_calendar(spark, store.root, DateWindow(jan(9)))
    assert collect_sorted_rows(calendar_df, "total") == [(7,)]
    assert [Path(file).parent.name for file in calendar_df.inputFiles()] == [
        "date=2024-01-31"
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        traffic_calendar(spark, store.root).collect()


def test_cameras_are_rebuilt_only_when_dependencies_change(spark, land, store):
    landing_dir = land(
        site_pages=[made.camera_page(1, "Elm St")],
        vehicle_passes=[passes(1, jan(1), 5)],
    )
    cameras_table = store.open(CAM_LOCATIONS)

    def refresh_and_get_commit_number(force: bool = False) -> int:
        refresh.refresh(
            LandingZone(spark, landing_dir).without("ledger"), store, JANUARY, force
        )
        return cameras_table.commit().number

    assert [refresh_and_get_commit_number(), refresh_and_get_commit_number()] == [1, 1]
    write_landing_file(landing_dir, "site_pages", [made.camera_page(2, "Oak St")])
    assert refresh_and_get_commit_number() == 2
    write_landing_file(landing_dir, "vehicle_passes", [passes(2, jan(9), 7, line_id=2)])
    assert refresh_and_get_commit_number() == 3
    cameras_table.overwrite(cameras_table.read().limit(0))
    assert refresh_and_get_commit_number() == 5
    assert collect_sorted_rows(
        cameras_table.read(), "location_code", "last_record"
    ) == [("1", jan(1)), ("2", jan(9))]
    assert refresh_and_get_commit_number(force=True) == 6


def test_fingerprint_depends_on_files_providers_and_fetch_cutoff(spark, land):
    landing_dir = land(site_pages=[made.camera_page(1, "Elm St")])
    landing = LandingZone(spark, landing_dir)
    tables = ("site_pages", "report_definitions")
    initial_fingerprint = landing.fingerprint(*tables)
    write_landing_file(landing_dir, "vehicle_passes", [passes(1, jan(1), 5)])
    assert landing.fingerprint(*tables) == initial_fingerprint
    assert landing.without("speed_portal").fingerprint(*tables) != initial_fingerprint
    assert (
        landing.without("speed_portal", "camera_site").fingerprint(*tables)
        != initial_fingerprint
    )
    assert landing.fetched_before(jan(5)).fingerprint(*tables) != initial_fingerprint
    os.utime(next(Path(landing.path("site_pages")).glob("*.parquet")), (1, 1))
    assert landing.fingerprint(*tables) != initial_fingerprint


@pytest.fixture
def scanned(spark, monkeypatch) -> dict:
    """Return an accumulator per landing table that counts the rows read from it."""
    row_counters = {
        source: spark.sparkContext.accumulator(0) for source in EDGE_CASE_TABLES
    }
    original_read = LandingZone.read

    def read_and_count(landing, source, *files):
        df = original_read(landing, source, *files)
        row_counter = row_counters[source]

        def count_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(LandingZone, "read", read_and_count)
    return row_counters


def test_load_scans_each_source_once_for_valid_and_rejected_rows(
    spark, awkward_dir, store, scanned
):
    sources = [
        feed.source for facts in feeds.ALL_FACTS.values() for feed in facts.feeds
    ]
    refresh.refresh_facts(LandingZone(spark, awkward_dir), store, JANUARY)
    assert {source: scanned[source].value for source in sources} == {
        source: len(EDGE_CASE_TABLES[source]) for source in sources
    }


@pytest.mark.parametrize(
    "name, source",
    [
        ("lane_report_rows", "lane_reports"),
        ("traffic_sheet_cells", "traffic_sheets"),
        ("officer_actions", "officer_workbooks"),
        ("report_parameters", "report_definitions"),
        ("speed_camera_picklist", "report_definitions"),
        ("overheight_camera_list", "site_pages"),
        ("approval_summary_by_queue", "csv_reports"),
        ("daily_self_test", "csv_reports"),
        ("pending_client_approval", "csv_reports"),
    ],
)
def test_report_is_scanned_once_for_valid_and_rejected_rows(
    spark, awkward_dir, scanned, name, source
):
    discover_queries()[name](spark, awkward_dir).collect()
    assert scanned[source].value == len(EDGE_CASE_TABLES[source])


def test_date_filter_is_pushed_down_for_quarantined_amber_rows(
    spark, land, store, monkeypatch
):
    plans, original_add = [], Quarantine.add

    def capture_plan_and_add(quarantine, rejects_df):
        plans.append(rejects_df._jdf.queryExecution().executedPlan().toString())
        original_add(quarantine, rejects_df)

    monkeypatch.setattr(Quarantine, "add", capture_plan_and_add)
    landing_dir = land(
        amber_rejects=[amber(None, at(7)), amber(None, at(8)), amber(3, None)]
    )
    window = DateWindow(jan(8), jan(8))
    stored_table = load_facts(
        LandingZone(spark, landing_dir), store, feeds.AMBER_FACTS, window
    )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(vio_date", plans[0])
    assert collect_sorted_rows(stored_table.quarantine.read(), "origin") == [
        ("2",),
        ("3",),
    ]


def test_reposting_old_entry_does_not_read_intervening_partitions(spark, land, store):
    history = [
        ledger(f"{day:02}0000", f"1/{day}/2024", "$1") for day in (1, 11, 12, 13)
    ]
    load_facts(
        LandingZone(spark, land(ledger_lines=history)), store, feeds.FINANCIAL_FACTS
    )
    corrupt_data_pages(store, days="2024-01-1?")

    entries = ["010000", *(str(200000 + 150 * n) for n in range(100))]
    batch = [ledger(entry, "1/20/2024", "$1", fetched_at=at(21)) for entry in entries]
    stored_table = load_facts(
        LandingZone(spark, land(ledger_lines=batch)), store, feeds.FINANCIAL_FACTS
    )
    assert sorted(stored_table.commit().days) == [jan(11), jan(12), jan(13), jan(20)]


def test_reposts_with_random_keys_open_only_their_previous_partitions(
    spark, land, store
):
    entries = [str(entry) for entry in random.Random(5).sample(range(10**9), 900)]
    history = [
        ledger(entry, f"1/{9 + n % 4}/2024", "$1")
        for n, entry in enumerate(entries[:600])
    ]
    load_facts(
        LandingZone(spark, land(ledger_lines=history)), store, feeds.FINANCIAL_FACTS
    )
    for file in Path(store.root).rglob("*=2024-01-1?/*.parquet"):
        file.write_bytes(b"not even a footer")

    posted_entries = entries[:600:4] + entries[600:]
    batch = [
        ledger(entry, "1/20/2024", "$1", fetched_at=at(21)) for entry in posted_entries
    ]
    stored_table = load_facts(
        LandingZone(spark, land(ledger_lines=batch)), store, feeds.FINANCIAL_FACTS
    )
    assert sorted(stored_table.commit().days) == [jan(10), jan(11), jan(12), jan(20)]
    assert stored_table.read(DateWindow(jan(20))).count() == 450


def test_incremental_load_with_new_facts_parses_only_the_new_page(
    spark, land, store, scanned
):
    landing_dir = land(
        site_pages=[made.camera_page(1, "Elm St"), made.camera_page(2, "Oak St")],
        report_definitions=[made.picklist("V - Ash St"), made.picklist("V - Yew St")],
        geocode_candidates=[made.candidate("ASH ST")],
        vehicle_passes=[passes(1, jan(1), 5)],
    )

    def load_and_collect_cameras() -> list[tuple]:
        landing = LandingZone(spark, landing_dir)
        load_facts(landing, store, feeds.TRAFFIC_FACTS)
        cameras_table = refresh.load_cameras_only(landing, store)
        return collect_sorted_rows(
            cameras_table.read(), "location_code", "locationdescription", "last_record"
        )

    assert load_and_collect_cameras() == [
        ("1", "Elm St", jan(1)),
        ("2", "Oak St", None),
        ("V", "Ash St", None),
    ]
    for table in ("site_pages", "report_definitions"):
        for file in Path(landing_dir, f"{table}.parquet").iterdir():
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    write_landing_file(
        landing_dir, "site_pages", [made.camera_page(2, "Fir St", page_id=3)]
    )
    write_landing_file(landing_dir, "vehicle_passes", [passes(1, jan(2), 5, line_id=2)])
    write_landing_file(
        landing_dir, "geocode_candidates", [made.candidate("YEW ST", candidate_id=2)]
    )
    assert load_and_collect_cameras() == [
        ("1", "Elm St", jan(2)),
        ("2", "Fir St", None),
        ("V", "Yew St", None),
    ]
    assert scanned["site_pages"].value == 3


def test_advancing_fetch_cutoff_parses_only_later_pages(spark, land, store, scanned):
    pages = [made.camera_page(n, "Elm St", fetched_at=at(n, 0)) for n in (1, 2, 3)]
    landing = LandingZone(spark, land(site_pages=pages)).without("speed_portal")
    for cutoff, n_parsed in ((jan(2), 1), (jan(3), 2), (None, 3), (None, 3)):
        cameras_table = refresh.load_cameras_only(landing.fetched_before(cutoff), store)
        assert cameras_table.read().count() == scanned["site_pages"].value == n_parsed
    refresh.load_cameras_only(landing, store, force=True)
    assert scanned["site_pages"].value == 6


def test_summaries_update_when_event_changes_date_and_camera(spark, land, store):
    landing_dir = land(
        amber_rejects=[amber(1, at(1)), amber(2, at(31)), amber(3, at(32))]
    )
    load_facts(LandingZone(spark, landing_dir), store, feeds.AMBER_FACTS)
    for summary_factory in (day_totals, camera_months):
        summary_factory(AMBER_TIME_REJECTS).update(store)

    write_landing_file(
        landing_dir,
        "amber_rejects",
        [amber(3, at(1), location_code=7, fetched_at=at(40))],
    )
    load_facts(
        LandingZone(spark, landing_dir),
        store,
        feeds.AMBER_FACTS,
        DateWindow(end=jan(1)),
        True,
    )
    totals_df = day_totals(AMBER_TIME_REJECTS).read(store)
    assert collect_sorted_rows(totals_df.drop("digest")) == [
        (jan(1), 2, 6),
        (jan(31), 1, 3),
    ]
    assert collect_sorted_rows(
        read_stored_activity(store, AMBER_TIME_REJECTS).drop("table_name")
    ) == [
        ("1001", jan(1), jan(31)),
        ("7", jan(1), jan(1)),
    ]


def test_excluding_days_splits_window_into_contiguous_ranges():
    assert JANUARY.without({jan(0), jan(1), jan(3), jan(4), jan(31)}) == [
        DateWindow(jan(2), jan(2)),
        DateWindow(jan(5), jan(30)),
    ]
    assert DateWindow().without({jan(5)}) == [
        DateWindow(None, jan(4)),
        DateWindow(jan(6), None),
    ]
