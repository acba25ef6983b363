"""Test publishing against a database embedded in the test JVM."""

import pytest

from lanetally.cli import main
from lanetally.plans.feeds import TRAFFIC_FACTS
from lanetally.plans.loads import load_facts
from lanetally.plans.publish import publish_to_database, rehearsal_database
from lanetally.plans.views import read_table
from lanetally.quarantine import Quarantine
from lanetally.sources.landing import LandingZone
from lanetally.store import schema
from tests.awkward import EDGE_CASE_TABLES
from tests.builders import at, camera_page, create_df, jan, passes, workbook
from tests.comparison import collect_sorted_rows


@pytest.fixture
def database(spark):
    with rehearsal_database(spark) as embedded_db:
        yield embedded_db


def test_publish_upserts_tables_and_quarantines_invalid_rows(
    spark, database, land, tmp_path
):
    padded_workbooks = [
        workbook(reasons=["Dark \t1\t0\t1", "Dark\t2\t0\t2", "Fog \t3\t0\t3"])
    ]
    landing_dir = land(**EDGE_CASE_TABLES | {"officer_workbooks": padded_workbooks})
    quarantine_dir = str(tmp_path / "held-back")

    result_df = publish_to_database(
        spark, landing_dir, database.url, quarantine_dir=quarantine_dir
    )
    assert collect_sorted_rows(
        result_df, "publish_order", "table_name", "published", "database_rows"
    ) == [
        (1, "cam_locations", 7, 7),
        (2, "violation_categories", 6, 6),
        (3, "traffic_counts", 12, 12),
        (4, "violations", 43, 43),
        (5, "financial", 8, 8),
        (6, "amber_time_rejects", 4, 4),
        (7, "rejections", 2, 2),
    ]
    assert collect_sorted_rows(
        Quarantine(spark, quarantine_dir).read(), "source", "reason"
    ) == [
        ("amber_time_rejects", "location_code not in cam_locations"),
        ("rejections", "key differs from another only in trailing spaces"),
        ("traffic_counts", "location_code not in cam_locations"),
        ("violations", "details too long"),
        ("violations", "location_code not in cam_locations"),
    ]
    financial_df = read_table(spark, landing_dir, schema.FINANCIAL)
    assert collect_sorted_rows(database.read(schema.FINANCIAL)) == collect_sorted_rows(
        financial_df
    )
    assert collect_sorted_rows(database.read(schema.AMBER_TIME_REJECTS))[0][:4] == (
        1,
        None,
        7,
        at(9),
    )

    corrections_dir = land(
        site_pages=[camera_page(1001, "New St")],
        vehicle_passes=[passes(1001, jan(8), 101), passes(1001, jan(1), 1)],
    )
    publish_to_database(spark, corrections_dir, database.url)
    counts = collect_sorted_rows(database.read(schema.TRAFFIC_COUNTS))
    assert (len(counts), counts[:2]) == (
        13,
        [("1001", jan(1), 1), ("1001", jan(8), 101)],
    )
    assert collect_sorted_rows(database.read(schema.CAM_LOCATIONS))[1][:2] == (
        "1001",
        "New St",
    )


def test_failed_merge_rolls_back_and_drops_staging_tables(spark, database):
    table = schema.AMBER_TIME_REJECTS
    database.create(schema.CAM_LOCATIONS)
    database.create(table)
    event = (1, None, 7, at(8), 3, "first")
    database.upsert(table, create_df(spark, table.ddl, [event, event]))

    batch = [(1, None, 7, at(8), 3, "second"), (2, "no such camera", 7, at(8), 3, None)]
    with pytest.raises(Exception, match="foreign key"):
        database.upsert(table, create_df(spark, table.ddl, batch))
    assert collect_sorted_rows(database.read(table)) == [event]
    assert not database.has("staged%") and not database.has("keyed%")


def test_store_is_published_incrementally(spark, database, land, store):
    def add_camera(code: str) -> None:
        camera = (code, "Elm St", None, None, "RL", *[None] * 5)
        store.open(schema.CAM_LOCATIONS).upsert(
            create_df(spark, schema.CAM_LOCATIONS.ddl, [camera])
        )

    def add_counts(*counts: dict) -> None:
        load_facts(
            LandingZone(spark, land(vehicle_passes=counts)),
            store,
            TRAFFIC_FACTS,
            force=True,
        )

    def publish_and_get_row_counts() -> dict[str, int]:
        result_df = publish_to_database(
            spark, store.root, database.url, days_per_transaction=2
        )
        return dict(
            collect_sorted_rows(
                result_df.filter("published > 0"), "table_name", "published"
            )
        )

    for table in schema.ALL_TABLES:
        store.create(table)
    add_camera("1")
    add_counts(*(passes(1, jan(day), day) for day in (1, 2, 3)), passes(2, jan(3), 7))
    assert publish_and_get_row_counts() == {"cam_locations": 1, "traffic_counts": 3}
    assert publish_and_get_row_counts() == {}

    # January 2 is restated, and January 3 is retried now that its missing camera exists.
    add_counts(passes(1, jan(2), 20, fetched_at=at(21)))
    add_camera("2")
    assert publish_and_get_row_counts() == {"cam_locations": 2, "traffic_counts": 1 + 2}
    assert collect_sorted_rows(database.read(schema.TRAFFIC_COUNTS), "count") == [
        (1,),
        (3,),
        (7,),
        (20,),
    ]


def test_cli_forwards_connection_and_type_options(spark, land, monkeypatch):
    captured_targets = []
    monkeypatch.setattr(
        "lanetally.plans.publish.publish",
        lambda *args: captured_targets.append(args[1]) or spark.range(0),
    )
    # This is a dummy password for the test.
    monkeypatch.setenv("REPORTS_PASSWORD", "not=real")
    options = "--url jdbc:other --property user=etl --secret-property password=REPORTS_PASSWORD"
    main(
        [
            "publish",
            land(),
            *options.split(),
            "--type-name=boolean=BIT",
            "--connections=3",
        ],
        spark,
    )
    (target,) = captured_targets
    assert target.properties == {"user": "etl", "password": "not=real"}
    assert (target.type_names, target.connections) == ({"boolean": "BIT"}, 3)
