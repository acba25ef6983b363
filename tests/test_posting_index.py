"""Test ledger file skipping. All data is synthetic, and some files are deliberately corrupted."""

import os
import random
from pathlib import Path

import pytest

from lanetally.cli import main
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.loads import load_financials
from lanetally.sources.landing import LandingZone
from lanetally.sources.ledger import general_ledger_detail
from lanetally.store.schema import FINANCIAL
from tests.builders import at, write_landing_file, jan, ledger
from tests.comparison import collect_sorted_rows

JAN_8_WINDOW = DateWindow(jan(8), jan(8))


def write_ledger_export(
    landing_dir: Path, fetch_day: int, **posting_days: int | None
) -> Path:
    dates = {
        entry: f"1/{day}/2024" if day else "soon" for entry, day in posting_days.items()
    }
    lines = [
        ledger(entry, day, "$1", fetched_at=at(fetch_day))
        for entry, day in dates.items()
    ]
    return write_landing_file(landing_dir, "ledger_lines", lines)


def corrupt_files(*files: Path) -> None:
    """Zero the files so that reads fail, preserving their sizes and timestamps."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_load_opens_only_files_with_matching_dates_or_recent_undated_lines(
    spark, store, tmp_path
):
    def load_entry_numbers(window: DateWindow) -> str:
        df = load_financials(spark, str(tmp_path), store.root, window)
        return "".join(
            entry for (entry,) in collect_sorted_rows(df, "journal_entry_no")
        )

    old_file = write_ledger_export(tmp_path, 7, a=6, b=None)
    spanning_file = write_ledger_export(tmp_path, 21, c=1, d=20)
    jan_8_file = write_ledger_export(tmp_path, 9, e=8, f=2)
    write_ledger_export(tmp_path, 10, g=9, h=None)
    main(["index-ledger", str(tmp_path)], spark)
    corrupt_files(old_file, spanning_file)
    assert load_entry_numbers(JAN_8_WINDOW) == "e"
    assert collect_sorted_rows(
        store.open(FINANCIAL).quarantine.read(), "fetched_at"
    ) == [(at(10),)]
    corrupt_files(jan_8_file)
    assert load_entry_numbers(DateWindow(jan(8), jan(9))) == "eg"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_entry_numbers(DateWindow(jan(8)))


def test_new_and_rewritten_files_are_read_before_they_are_indexed(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    indexed_file = write_ledger_export(tmp_path, 2, a=1)
    rewritten_file = write_ledger_export(tmp_path, 3, b=2)
    assert landing.fetched_before(jan(3)).index_ledger(files_per_batch=1) == 2
    corrupt_files(indexed_file)
    write_ledger_export(tmp_path, 9, b=2, c=8).replace(rewritten_file)
    write_ledger_export(tmp_path, 9, d=8)
    for n_new_files in (2, 0):
        detail_df = general_ledger_detail(spark, landing.root, window=JAN_8_WINDOW)
        assert collect_sorted_rows(detail_df, "journal_entry_no") == [("c",), ("d",)]
        assert landing.index_ledger() == n_new_files
    assert landing.without("ledger").read_days("ledger_lines", JAN_8_WINDOW).isEmpty()


def test_reads_exactly_the_relevant_files_for_any_window(spark, tmp_path):
    rng = random.Random(3)
    landing = LandingZone(spark, str(tmp_path))
    exports = {
        fetch_day: rng.sample([None, None, *range(1, 20)], 2)
        for fetch_day in range(1, 21)
    }
    for fetch_day, (day_a, day_b) in exports.items():
        write_ledger_export(tmp_path, fetch_day, a=day_a, b=day_b)
    landing.index_ledger()

    windows = [DateWindow(jan(start), jan(start + 3)) for start in (1, 7, 15, 40)]
    for window in (*windows, ALL_DATES, DateWindow(end=jan(3)), DateWindow(jan(18))):
        loaded_dates = {jan(day) for day in rng.sample(range(1, 20), 9)}
        pending_days = {
            day
            for day in range(1, 20)
            if jan(day) in window and jan(day) not in loaded_dates
        }
        fetch_times_df = (
            landing.read_days("ledger_lines", window, loaded_dates)
            .select("fetched_at")
            .distinct()
        )
        assert collect_sorted_rows(fetch_times_df) == [
            (at(fetch_day),)
            for fetch_day, posting_days in exports.items()
            if pending_days & {*posting_days}
            or (None in posting_days and jan(fetch_day) in DateWindow(window.start))
        ]
