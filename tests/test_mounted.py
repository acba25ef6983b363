"""Test listing and reading files on executors. All data, including corrupt data, is synthetic."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from lanetally.period import DateWindow
from lanetally.plans.folders import compute_lane_file_totals, load_lane_folders
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import TRAFFIC_COUNTS, VIOLATIONS
from tests.builders import jan, lane, lane_file, save
from tests.comparison import collect_sorted_rows

DAY_PARTITION = "report_date=2024-01-08"
PASSES_CSV_HEADER = "iLocationCode,Ddate,VehPass\n"


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def raw(tmp_path, monkeypatch) -> Path:
    """Return a raw directory, limiting Spark readers to its manifest to catch driver-side listing."""
    raw_dir = tmp_path / "raw"

    def add_path_guard(original_read):
        def guarded_read(reader, path=None, *args, **options):
            assert str(raw_dir) not in str(path) or "_manifest" in str(
                path
            ), "listed on the driver"
            return original_read(reader, path, *args, **options)

        return guarded_read

    for reader_cls in DataFrameReader, DataStreamReader:
        for method in "load", "text":
            monkeypatch.setattr(
                reader_cls, method, add_path_guard(getattr(reader_cls, method))
            )
    return raw_dir


def lanes(code: str, count: int) -> str:
    return lane_file(lane(code, citations_issued=count))["body"]


def test_lane_folders_load_without_driver_side_listing(raw, store):
    files = {
        f"{DAY_PARTITION}/1.tsv": lanes("A", 1),
        "report_date=2024-01-09/2.tsv": lanes("B", 1),
    }
    table = load_lane_folders(save(raw, files), store, DateWindow(jan(8), jan(8)))
    assert collect_sorted_rows(
        compute_lane_file_totals(table.read()), "file_id", "lanes"
    ) == [(1, 1)]
