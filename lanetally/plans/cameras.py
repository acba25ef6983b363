"""Build the camera table, with locations from vendor pages and active dates from the fact tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.functions.dates import named_date
from lanetally.functions.text import LABEL_SEPARATOR
from lanetally.operators.rows import latest_per_key, union_all
from lanetally.operators.screening import ValidationResult, validate_records
from lanetally.operators.selection import all_not_null
from lanetally.plans.progress import Progress, progress_table
from lanetally.programme import SPEED
from lanetally.scratch import materialize
from lanetally.session import run_concurrently
from lanetally.sources.definitions import parse_picklists
from lanetally.sources.geocodes import geocode
from lanetally.sources.landing import LandingZone
from lanetally.sources.pages import parse_camera_pages
from lanetally.store.schema import (
    CAM_LOCATIONS,
    CAMERA_FACT_TABLES,
    TRAFFIC_COUNTS,
    VIOLATIONS,
    Field,
    Table,
)
from lanetally.store.tables import Store, StoredTable

log = logging.getLogger(__name__)

# Fact tables that determine a camera's active dates, in priority order, mapped to source labels.
LIFETIME_SOURCES = {TRAFFIC_COUNTS: "traffic", VIOLATIONS: "violations"}

CODES_WITHOUT_CAMERA = Table(
    "codes_without_camera",
    (
        Field("table_name", "string"),
        Field("location_code", "string"),
        Field("first_date", "date"),
        Field("last_date", "date"),
    ),
    key=("table_name", "location_code"),
)

SIGHTING_SOURCES = ("site_pages", "report_definitions")
CAMERA_SOURCES = (*SIGHTING_SOURCES, "geocode_candidates")
# The latest sighting of each camera at each address. Previous addresses are retained because the
# choice of address depends on geocoding results, which can change.
SIGHTINGS = Table(
    "camera_sightings",
    (
        *(Field(name, "string") for name in ("location_code", "location", "cam_type")),
        Field("effective_date", "date"),
        Field("speed_limit", "int"),
        Field("status", "boolean"),
        Field("fetched_at", "timestamp_ntz"),
        Field("file_id", "bigint"),
        *(Field(name, "int") for name in ("parameter_no", "entry_no")),
    ),
    key=("location_code", "location", "cam_type"),
)
SIGHTED_FILES = progress_table("camera_sightings_files")

_SIGHTING_VERSION = ("fetched_at", "file_id", "parameter_no", "entry_no")


def compute_location_activity(
    facts: Mapping[Table, DataFrame], also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and the first and last date per fact table and location code."""
    facts_df = union_all(
        df.withColumns({"table_name": F.lit(table.name), "day": table.day()})
        for table, df in facts.items()
    )
    return (
        facts_df.filter(all_not_null("location_code"))
        .groupBy("table_name", "location_code", *also_by)
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def compute_lifetimes(activity_df: DataFrame) -> DataFrame:
    """Compute each location's first and last date from traffic counts, falling back to violations."""

    def aggregate_per_source(column: str) -> list[Column]:
        return [
            F.max(F.when(F.col("table_name") == table.name, F.col(column)))
            for table in LIFETIME_SOURCES
        ]

    first_dates = aggregate_per_source("first_date")
    first_date = F.coalesce(*first_dates)
    last_date = F.coalesce(*aggregate_per_source("last_date"))
    source_names = LIFETIME_SOURCES.values()
    sources = (
        F.when(day.isNotNull(), name) for day, name in zip(first_dates, source_names)
    )
    return activity_df.groupBy("location_code").agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.datediff(last_date, first_date).alias("days_active"),
        F.coalesce(*sources).alias("source"),
    )


def codes_without_camera(activity_df: DataFrame, cameras_df: DataFrame) -> DataFrame:
    """Return the ``compute_location_activity`` rows whose location code has no matching camera."""
    unmatched_df = activity_df.join(
        cameras_df.select("location_code"), "location_code", "left_anti"
    )
    return unmatched_df.select(*activity_df.columns)


def camera_sightings(landing: LandingZone) -> ValidationResult:
    """Read, parse and geocode all camera sightings from site pages and picklists."""
    parsed = parse_sightings(*map(landing.read, SIGHTING_SOURCES))
    return parsed.with_rows(_geocode_sightings(parsed.rows, landing))


def parse_sightings(pages_df: DataFrame, definitions_df: DataFrame) -> ValidationResult:
    """Parse one sighting for each occurrence of a camera on a site page or in a picklist."""
    page_sightings_df = parse_camera_pages(pages_df).filter(F.col("site_code") != "")
    page_sightings_df = page_sightings_df.select(
        F.col("site_code").alias("location_code"),
        "location",
        "cam_type",
        named_date("effective_date").alias("effective_date"),
        F.zeroifnull(F.col("speed_limit").try_cast("int")).alias("speed_limit"),
        (F.col("status") == "Active").alias("status"),
        "fetched_at",
        F.col("page_id").alias("file_id"),
    )
    picklists = parse_picklists(definitions_df)
    sightings_df = union_all(
        [page_sightings_df, picklists.rows.withColumn("cam_type", F.lit(SPEED))]
    )
    return picklists.with_rows(sightings_df).select(*SIGHTINGS.columns)


def reject_ungeocoded(sightings: ValidationResult) -> ValidationResult:
    """Reject speed cameras whose address could not be geocoded.

    Speed cameras listed without an address are kept, as are all cameras with their own site page.
    """
    is_speed = F.col("cam_type") == SPEED
    has_no_address = is_speed & (F.col("location") == "")
    has_coordinates = (F.col("lat") != 0) & (F.col("long") != 0)
    sightings_df = sightings.rows.withColumns(
        {"is_speed": is_speed}
        | {axis: F.when(~has_no_address, F.col(axis)) for axis in ("lat", "long")}
    )
    return validate_records(
        sightings_df,
        "report_definitions",
        {
            "speed camera without coordinates": ~is_speed
            | has_no_address
            | has_coordinates
        },
        origin=F.col("file_id"),
        position=F.concat_ws(".", "parameter_no", "entry_no"),
        record=F.concat_ws(LABEL_SEPARATOR, "location_code", "location"),
    ).after(sightings)


def get_latest_sightings(sightings_df: DataFrame) -> DataFrame:
    """Return the latest sighting per camera, giving picklists precedence over site pages."""
    latest_df = latest_per_key(
        sightings_df, ["location_code"], ("is_speed", *_SIGHTING_VERSION)
    )
    return latest_df.withColumnRenamed("location", "locationdescription")


def add_camera_dates(cameras_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Add active dates to cameras. A page's effective date overrides the first date in the facts."""
    effective_date = F.coalesce("effective_date", "first_date")
    date_cols = {
        "effective_date": effective_date,
        "last_record": F.col("last_date"),
        "days_active": F.datediff("last_date", effective_date),
    }
    joined_df = cameras_df.join(compute_lifetimes(activity_df), "location_code", "left")
    return joined_df.withColumns(date_cols).select(*CAM_LOCATIONS.columns)


def fingerprint_camera_inputs(files_fingerprint: str, store: Store) -> str:
    """Fingerprint the camera table's inputs by combining the ``files_fingerprint`` of the
    ``CAMERA_SOURCES`` with the fact tables' commit numbers."""
    return f"{files_fingerprint}, commits {[store.open(table).commit().number for table in CAMERA_FACT_TABLES]}"


def cameras_up_to_date(store: Store, fingerprint: str) -> bool:
    """Return whether a load completed for ``fingerprint`` and the camera table is unchanged since."""
    unmatched_table = store.open(CODES_WITHOUT_CAMERA)
    return (
        unmatched_table.exists()
        and unmatched_table.commit().reflects == _hash_load_state(store, fingerprint)
    )


def place_cameras(landing: LandingZone, store: Store, force: bool = False) -> DataFrame:
    """Update the stored sightings and return the latest geocoded sighting of each camera.

    This reads no fact tables, so it can run concurrently with the fact loads. Unless ``force`` is
    set, only new pages and picklists are parsed. Stored sightings are retained, even while their
    source is unavailable. All addresses are geocoded again on each run. Speed cameras rejected
    for missing coordinates are written to the camera table's quarantine.
    """
    for source in SIGHTING_SOURCES:
        if not landing.has(source):
            log.warning(
                "Skipping %s for %s: source not available", source, CAM_LOCATIONS.name
            )

    sightings_table = store.create(SIGHTINGS)
    quarantine = store.open(CAM_LOCATIONS).quarantine
    progress = Progress(
        landing, store, SIGHTED_FILES, *SIGHTING_SOURCES, from_start=force
    )
    parsed = parse_sightings(*map(progress.new_rows, SIGHTING_SOURCES))
    sightings_df = union_all(
        [parsed.rows.withColumn("is_new", F.lit(True)), sightings_table.read()]
    )
    geocoded_df = materialize(_geocode_sightings(sightings_df, landing))
    latest_df = latest_per_key(
        geocoded_df, SIGHTINGS.key, (*_SIGHTING_VERSION, "is_new")
    )

    rejects_df = reject_ungeocoded(parsed.with_rows(geocoded_df)).rejects
    run_concurrently(
        store.spark,
        [
            partial(sightings_table.overwrite, latest_df),
            partial(quarantine.add, rejects_df),
        ],
    )
    progress.save()
    return get_latest_sightings(reject_ungeocoded(parsed.with_rows(latest_df)).rows)


def load_cameras(
    store: Store,
    cameras_df: DataFrame,
    activity_df: DataFrame,
    fingerprint: str | None = None,
) -> StoredTable:
    """Upsert placed ``cameras``, dated by ``activity``, then record the codes there that have no
    camera. The last step remembers ``inputs`` for ``cameras_built_from``."""
    cameras_table = store.create(CAM_LOCATIONS)
    cameras_table.upsert(add_camera_dates(cameras_df, activity_df))
    unmatched_table = store.create(CODES_WITHOUT_CAMERA)
    unmatched_table.overwrite(
        codes_without_camera(activity_df, cameras_table.read()),
        _hash_load_state(store, fingerprint),
    )
    if not unmatched_table.read().isEmpty():
        log.warning(
            "Some location codes of the facts have no camera; see %s",
            unmatched_table.path,
        )
    return cameras_table


def _geocode_sightings(sightings_df: DataFrame, landing: LandingZone) -> DataFrame:
    return geocode(
        sightings_df, landing.read("geocode_candidates"), ["file_id", "entry_no"]
    )


def _hash_load_state(store: Store, fingerprint: str | None) -> int:
    state = f"{fingerprint}, cameras {store.open(CAM_LOCATIONS).commit().number}"
    return int.from_bytes(sha256(state.encode()).digest()[:8], "big", signed=True)
