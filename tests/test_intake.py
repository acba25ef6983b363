"""Test raw file ingestion into the landing zone. All data, including corrupt data, is synthetic."""

import csv
import io
import math
import os
import random
import shutil
from pathlib import Path

import pytest
from lanetally.plans.loads import load_financials
from lanetally.plans.views import read_table
from lanetally.sources.landing import SCHEMAS, LandingZone
from lanetally.sources.workbooks import officer_actions
from lanetally.store import schema
from tests import builders as made
from tests.builders import ERROR_PAGE, at, create_df, jan, save
from tests.comparison import collect_sorted_rows

PASSES_CSV_HEADER = "iLocationCode,Ddate,VehPass\n"


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))


def corrupt_checksum(path: Path) -> None:
    """Write an invalid checksum so Hadoop fails on read, revealing whether the file is opened."""
    path.with_name(f".{path.name}.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))


def test_read_preserves_partition_columns_written_by_collector(spark, landing):
    df = create_df(spark, SCHEMAS["vehicle_passes"], [(1, at(9), 7, jan(8), 5)])
    df.write.partitionBy("ddate").parquet(landing.path("vehicle_passes"))
    assert collect_sorted_rows(landing.read("vehicle_passes"), "ddate") == [(jan(8),)]
