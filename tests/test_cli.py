from datetime import date

import pytest

from lanetally.cli import build_parser, main
from lanetally.store.schema import CAM_LOCATIONS, TRAFFIC_COUNTS
from lanetally.streaming.silence import CAMERA_ACTIVITY
from tests.builders import (
    camera_page,
    write_landing_file,
    jan,
    passes,
    save,
    traffic_sheet,
)
from tests.comparison import collect_sorted_rows


def test_refresh_defaults_to_previous_90_days():
    args = build_parser(today=date(2024, 3, 1)).parse_args(["refresh", "in", "out"])
    assert (args.start, args.end) == (date(2023, 12, 2), date(2024, 2, 29))
    assert (args.force, args.rebuild_cameras) == (False, True)


def test_refresh_then_query(spark, land, store, tmp_path, capsys):
    counts = [passes(1, jan(day), 5) for day in (1, 4, 9)]
    first_dir = land(vehicle_passes=counts, site_pages=[camera_page(1, "Old St")])
    second_dir = land(
        vehicle_passes=[passes(1, jan(1), 6)], site_pages=[camera_page(1, "New St")]
    )
    options = "--start 2024-01-01 --end 2024-01-05 --without ledger --without speed_portal".split()

    main(["refresh", first_dir, store.root, *options], spark)
    main(
        [
            "refresh",
            second_dir,
            store.root,
            *options,
            "--force",
            "--no-rebuild-cameras",
        ],
        spark,
    )
    assert collect_sorted_rows(store.read(TRAFFIC_COUNTS)) == [
        ("1", jan(1), 6),
        ("1", jan(4), 5),
    ]
    assert collect_sorted_rows(store.read(CAM_LOCATIONS), "locationdescription") == [
        ("Old St",)
    ]

    main(
        ["query", "camera_outages", store.root, "--output", str(tmp_path / "outages")],
        spark,
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "outages"))) == [
        ("1", jan(2), jan(3), 2)
    ]

    capsys.readouterr()
    main(["unused", store.root, "--keep-commits", "1"], spark)
    replaced_partition, *summary_dirs = capsys.readouterr().out.splitlines()
    assert replaced_partition.endswith("date=2024-01-01")
    assert [folder.split("/")[-3] for folder in summary_dirs] == [
        "traffic_counts_by_date",
        "traffic_counts_by_camera",
    ]


def test_land_then_stream_raw_exports(spark, store, tmp_path):
    partition_dir = tmp_path / "raw" / "report_date=2024-01-08"
    partition_dir.mkdir(parents=True)
    (partition_dir / "1.csv").write_text(
        'iLocationCode,Ddate,VehPass\n7,1/8/2024,"1,200"\n'
    )
    landing_dir = str(tmp_path / "landing")

    main(["land", str(partition_dir.parent), landing_dir, "vehicle_passes"], spark)
    main(["stream", landing_dir, store.root, "signs_of_life"], spark)
    assert collect_sorted_rows(store.read(CAMERA_ACTIVITY)) == [(7, jan(8), jan(8), 1)]


def test_ingest_and_watch_raw_files_then_audit_register(spark, store, tmp_path, capsys):
    export = "iLocationCode,Ddate,VehPass\n7,1/8/2024,5"
    raw_dir = save(
        tmp_path / "raw", {"vehicle_passes/fetch_date=2024-01-09/1.csv": export}
    )
    landing_dir = str(tmp_path / "landing")
    main(["ingest", raw_dir, landing_dir, store.root, "--start", "2024-01-01"], spark)

    sheet = traffic_sheet(jan(8), jan(8), ("VRW1", 6))["body"]
    sheet_path = "traffic_sheets/report_date=2024-01-08/end_date=2024-01-08/2.tsv"
    save(tmp_path / "raw", {sheet_path: sheet})
    main(["watch", raw_dir, store.root], spark)
    assert collect_sorted_rows(store.read(TRAFFIC_COUNTS)) == [
        ("7", jan(8), 5),
        ("VRW1", jan(8), 6),
    ]

    write_landing_file(landing_dir, "vehicle_passes", [passes(8, jan(8), 1)])
    capsys.readouterr()
    main(["register", landing_dir], spark)
    output = capsys.readouterr().out
    assert "|vehicle_passes|2024-01-20|0 " in output and "2024-01-09" not in output


def test_query_rejects_unsupported_options_and_unknown_names(spark):
    with pytest.raises(SystemExit, match="does not take location"):
        main(["query", "camera_outages", "anywhere", "--location", "1"], spark)
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "nothing", "anywhere"], spark)


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert "payee_spend                     Who is paid" in capsys.readouterr().out
