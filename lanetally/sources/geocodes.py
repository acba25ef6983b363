"""Geocoding of camera addresses from cached geocoder responses."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.addresses import query_address
from lanetally.operators.rows import first_per_key, skew_join
from lanetally.operators.selection import all_not_null
from lanetally.operators.similarity import edit_distance_join
from lanetally.scratch import materialize
from lanetally.sources.definitions import parse_picklists
from lanetally.sources.landing import LandingZone
from lanetally.sources.pages import parse_camera_pages

COORDINATE_TYPE = "decimal(6,4)"
SCORE_THRESHOLD = 80


def get_accepted_coordinates(candidates: DataFrame) -> DataFrame:
    """Return coordinates for each address whose top-ranked candidate exceeds the score threshold.

    Provider rank takes precedence: lower-ranked candidates are ignored even if they score higher.
    """
    top_ranked_df = first_per_key(
        candidates, ["address"], ["candidate_rank", "candidate_id"]
    )
    # Spark sorts NaN above infinity, so the upper bound excludes both.
    accepted_df = top_ranked_df.filter(
        (F.col("score") > SCORE_THRESHOLD) & (F.col("score") < math.inf)
    )
    return accepted_df.select(
        F.col("address").alias("query_address"),
        F.col("y").try_cast(COORDINATE_TYPE).alias("lat"),
        F.col("x").try_cast(COORDINATE_TYPE).alias("long"),
    )


def geocode(
    locations: DataFrame, candidates: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Add ``query_address``, ``lat`` and ``long`` for the ``location`` of each row.

    ``spread_by`` lists columns that distinguish rows with the same address, to mitigate join skew.
    """
    normalized_df = locations.withColumn("query_address", query_address("location"))
    geocoded_df = skew_join(
        normalized_df,
        get_accepted_coordinates(candidates),
        ["query_address"],
        spread_by,
    )
    return geocoded_df.select(*normalized_df.columns, "lat", "long")


def find_closest_cached_addresses(
    addresses: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest cached address and its edit distance for each uncached address."""
    cached_df = candidates.select(F.col("address").alias("query_address")).distinct()
    requested_df = addresses.select("query_address").distinct()
    uncached_df = materialize(
        requested_df.join(cached_df, "query_address", "left_anti")
    )
    matches_df = edit_distance_join(uncached_df, cached_df, max_distance)
    closest_df = first_per_key(matches_df, ["wanted"], ["distance", "known"])
    suggestions_df = closest_df.withColumnsRenamed(
        {"wanted": "query_address", "known": "suggestion"}
    )
    return uncached_df.join(suggestions_df, "query_address", "left")


def geocode_camera_addresses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each camera address with its normalized form and any accepted coordinates."""
    landing = LandingZone(spark, landing_dir)
    addresses = _read_camera_addresses(landing).distinct()
    return geocode(
        addresses, landing.read("geocode_candidates"), spread_by=["location"]
    )


def suggest_geocode_matches(
    spark: SparkSession, landing_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest a fuzzy match for each camera address missing from the geocoder cache."""
    landing = LandingZone(spark, landing_dir)
    normalized_df = _read_camera_addresses(landing).select(
        query_address("location").alias("query_address")
    )
    return find_closest_cached_addresses(
        normalized_df, landing.read("geocode_candidates"), max_distance
    )


def _read_camera_addresses(landing: LandingZone) -> DataFrame:
    pages_df = parse_camera_pages(landing.read("site_pages")).select("location")
    picklists_df = parse_picklists(landing.read("report_definitions")).rows.select(
        "location"
    )
    return pages_df.union(picklists_df).filter(all_not_null("location"))
