from pathlib import Path

import pytest

from lanetally.period import REPORTING_WINDOW
from lanetally.plans import duckdb_sql, refresh
from lanetally.sources.landing import PROVIDERS, SCHEMAS, LandingZone
from lanetally.store.schema import FACT_TABLES, TRAFFIC_COUNTS, VIOLATIONS
from lanetally.store.tables import Store, StoredTable
from tests.awkward import EDGE_CASE_TABLES
from tests.builders import camera_page, candidate, write_landing_file, jan, picklist
from tests.comparison import assert_matches_sql, collect_sorted_rows


def test_refresh_resumes_after_interrupted_write(
    spark, awkward_dir, store, monkeypatch
):
    landing = LandingZone(spark, awkward_dir)
    original_write = StoredTable.write_files

    def interrupt_second_violations_write(self, df):
        if self.table != VIOLATIONS or self.commit().number == 0:
            return original_write(self, df)
        original_write(self, df.filter("violation_cat < 4"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "write_files", interrupt_second_violations_write)
        refresh.refresh_facts(
            landing, store, REPORTING_WINDOW, days_per_commit=40, in_parallel=False
        )

    (uncommitted_dir,) = store.open(VIOLATIONS).unused_folders()
    assert Path(uncommitted_dir).name == "date=2024-01-16"
    assert set(collect_sorted_rows(store.read(VIOLATIONS), "date")) == {(jan(8),)}
    prior_commits = {
        table: store.open(table).commit() for table in (TRAFFIC_COUNTS, VIOLATIONS)
    }

    refresh.refresh_facts(landing, Store(spark, store.root), REPORTING_WINDOW)
    assert_matches_sql(
        refresh.compute_daily_totals(store),
        awkward_dir,
        duckdb_sql.REFRESHED_DAILY_TOTALS,
    )
    for table, commit in prior_commits.items():
        assert set(commit.folders) <= set(store.open(table).commit().folders)


def test_missing_provider_is_skipped_and_backfilled_later(
    spark, awkward_dir, store, tmp_path, caplog
):
    for table in set(SCHEMAS) - set(PROVIDERS["speed_portal"]):
        write_landing_file(tmp_path / "partial", table, EDGE_CASE_TABLES[table])
    refresh.refresh_without_speed_source(spark, str(tmp_path / "partial"), store.root)
    assert all(
        f"Skipping {table}" in caplog.text for table in PROVIDERS["speed_portal"]
    )

    totals_df = refresh.full_refresh(spark, awkward_dir, store.root)
    assert_matches_sql(totals_df, awkward_dir, duckdb_sql.REFRESHED_TABLE_TOTALS)

    commits = [store.open(table).commit() for table in FACT_TABLES]
    rerun_totals_df = refresh.full_refresh(spark, awkward_dir, store.root)
    assert [store.open(table).commit() for table in FACT_TABLES] == commits
    assert collect_sorted_rows(rerun_totals_df) == collect_sorted_rows(totals_df)


def test_refresh_creates_all_tables_from_empty_landing_zone(spark, land):
    counts = dict(
        collect_sorted_rows(
            refresh.full_refresh(spark, land()), "table_name", "row_count"
        )
    )
    assert counts.pop("violation_categories") == 6
    assert list(counts.values()) == [0] * 6


def test_rejects_unknown_provider(spark, awkward_dir):
    with pytest.raises(ValueError, match="radar"):
        LandingZone(spark, awkward_dir).without("radar")


def test_stored_speed_camera_takes_precedence_over_site_page_when_portal_is_down(
    spark, land, store
):
    landing_dir = land(
        site_pages=[camera_page(1001, "Oak St"), camera_page(2, "Ash St")],
        report_definitions=[picklist("1001 - Elm St")],
        geocode_candidates=[candidate("ELM ST")],
    )
    refresh.load_cameras_only(LandingZone(spark, landing_dir), store)
    cameras_table = refresh.load_cameras_only(
        LandingZone(spark, landing_dir).without("speed_portal"), store
    )
    assert collect_sorted_rows(
        cameras_table.read(), "location_code", "cam_type", "locationdescription"
    ) == [
        ("1001", "SC", "Elm St"),
        ("2", "RL", "Ash St"),
    ]
