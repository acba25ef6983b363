"""Parse pages scraped from the camera site: camera details, option lists and monthly deployments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import named_time
from lanetally.functions.markup import (
    extract_elements,
    first_element,
    extract_direct_content,
    text_of,
    strip_html_comments,
)
from lanetally.functions.text import empty_if_null, split_label, null_if_empty
from lanetally.operators.rows import latest_per_key, with_column_evaluated_once
from lanetally.operators.screening import ValidationResult, validate_records
from lanetally.operators.selection import site_type_filter, all_not_null
from lanetally.period import REPORTING_SEASON, DateWindow
from lanetally.programme import (
    ALL_LOCATIONS_LABEL,
    ALL_TYPES,
    CITY,
    OVER_HEIGHT,
    SITE_TYPES,
)
from lanetally.quarantine import quarantine_rejects
from lanetally.sources.landing import PAGE_VERSION, read_landing_table

# Regex for the details paragraph of a camera page, and the field name of each capture group.
CAMERA_PATTERN = (
    r"Site Code:\s*(\d*)\s*(.*?)\s+Jurisdiction: (\S)\s*Date Created: (.*?)\s+Created By: (.*?)"
    r"\s+Effective Date: (.*?)\s+Speed Limit: (\d*)\s+Status: (\w*)"
)
CAMERA_FIELDS = (
    "site_code",
    "location",
    "jurisdiction",
    "date_created",
    "created_by",
    "effective_date",
    "speed_limit",
    "status",
)
CAMERA_NOT_FOUND_MESSAGE = "No location exists with the selected ID!"

# HTML attributes that identify the camera dropdown and the deployment table on their pages.
CAMERA_SELECT_ATTRS = {"id": "ComboBox0"}
DEPLOYMENT_TABLE_ATTRS = {"class": "detail", "border": "1"}

DEPLOYMENT_CELLS = (
    "id",
    "start_time",
    "end_time",
    "location",
    "officer",
    "equip_type",
    "issued",
    "rejected",
)


def parse_camera_pages(pages: DataFrame) -> DataFrame:
    """Extract nine string fields from each camera page; all are null if it has no camera details.

    The camera type comes from the page content, not from the request.
    """

    def page_contains(phrase: str) -> Column:
        return F.exists("paragraphs", lambda text: text.contains(phrase))

    paragraph = F.get(
        F.filter("paragraphs", lambda text: text.contains("Effective Date")), 0
    )
    matched_text = F.regexp_extract(
        F.replace(paragraph, F.lit("\xa0"), F.lit(" ")), CAMERA_PATTERN, 0
    )
    type_matches = (
        F.when(page_contains(f"{CITY}{cam_type}"), cam_type) for cam_type in SITE_TYPES
    )

    cameras = pages.filter(F.col("layout") == "camera")
    paragraph_texts = F.transform(
        extract_elements(strip_html_comments("html"), "p"), text_of
    )
    cameras = with_column_evaluated_once(cameras, "paragraphs", paragraph_texts)
    cameras = with_column_evaluated_once(
        cameras,
        "details",
        F.when(~page_contains(CAMERA_NOT_FOUND_MESSAGE), matched_text),
    )
    details = null_if_empty("details")
    return cameras.select(
        "page_id",
        "fetched_at",
        *(
            F.regexp_extract(details, CAMERA_PATTERN, group).alias(name)
            for group, name in enumerate(CAMERA_FIELDS, start=1)
        ),
        F.when(details.isNotNull(), F.coalesce(*type_matches, F.lit(""))).alias(
            "cam_type"
        ),
    )


def parse_camera_options(
    pages: DataFrame, cam_type: str = OVER_HEIGHT
) -> ValidationResult:
    """Parse the cameras from each district's latest report form that contains the dropdown."""
    forms = pages.filter((F.col("layout") == "options") & site_type_filter(cam_type))
    dropdown = first_element(strip_html_comments("html"), "select", CAMERA_SELECT_ATTRS)
    latest_forms = _get_latest_pages_with_fragment(
        forms, dropdown, ["client_code", "cam_type"]
    )
    options = latest_forms.select(
        "page_id", "client_code", F.posexplode(extract_elements("fragment", "option"))
    ).withColumns({"option_no": F.col("pos") + 1, "label": text_of("col")})

    label_parts = split_label("label")
    return validate_records(
        options.filter(F.col("label") != ALL_LOCATIONS_LABEL),
        "site_pages",
        {"not one code and one address": F.array_size(label_parts) == 2},
        origin=F.col("page_id"),
        position=F.col("option_no"),
        record=F.col("label"),
    ).select(
        "client_code",
        "option_no",
        F.get(label_parts, 0).alias("location_code"),
        F.get(label_parts, 1).alias("description"),
    )


def extract_deployment_table() -> Column:
    """Extract the rows of a page's deployment table, excluding nested tables; null if it is missing."""
    return extract_direct_content(
        strip_html_comments("html"), "table", DEPLOYMENT_TABLE_ATTRS
    )


def parse_deployments(
    pages: DataFrame, window: DateWindow, cam_type: str = ALL_TYPES
) -> DataFrame:
    """Parse the completed deployments that fall entirely within ``window``.

    Each month is read from its latest page that contains the table, so a failed scrape does not
    mask earlier data. Months with no such page are omitted.
    """
    deployment_pages = pages.filter(
        (F.col("layout") == "deployments") & site_type_filter(cam_type)
    )
    request_key = ["client_code", "cam_type", "page_month"]
    latest_pages = _get_latest_pages_with_fragment(
        deployment_pages, extract_deployment_table(), request_key
    )
    rows = latest_pages.select(
        "page_id", "cam_type", F.posexplode(extract_elements("fragment", "tr"))
    )
    rows = with_column_evaluated_once(rows, "cells", extract_elements("col", "td"))
    rows = rows.filter(F.array_size("cells") == len(DEPLOYMENT_CELLS))

    fields = (
        _parse_deployment_cell(name, index)
        for index, name in enumerate(DEPLOYMENT_CELLS)
    )
    deployments = with_column_evaluated_once(
        rows, "deployment", F.struct(*fields)
    ).select("page_id", (F.col("pos") + 1).alias("row_no"), "cam_type", "deployment.*")
    return deployments.filter(all_not_null("start_time", "end_time")).filter(
        window.encloses(F.to_date("start_time"), F.to_date("end_time"))
    )


def camera_page_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the nine camera fields for each scraped camera page."""
    return parse_camera_pages(read_landing_table(spark, landing_dir, "site_pages"))


def overheight_camera_list(
    spark: SparkSession, landing_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return each district's over-height cameras, quarantining options with malformed labels."""
    options = parse_camera_options(read_landing_table(spark, landing_dir, "site_pages"))
    return quarantine_rejects(options, quarantine_dir)


def deployment_report(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = REPORTING_SEASON,
    cam_type: str = ALL_TYPES,
) -> DataFrame:
    """Return red-light and over-height camera deployments within a date window."""
    return parse_deployments(
        read_landing_table(spark, landing_dir, "site_pages"), window, cam_type
    )


def _get_latest_pages_with_fragment(
    pages: DataFrame, fragment: Column, key: list[str]
) -> DataFrame:
    """Return the latest page per key that has ``fragment``. The full HTML is not shuffled."""
    matching_pages = with_column_evaluated_once(pages, "fragment", fragment).filter(
        F.col("fragment").isNotNull()
    )
    return latest_per_key(matching_pages.drop("html"), key, PAGE_VERSION)


def _parse_deployment_cell(name: str, index: int) -> Column:
    cell = F.get("cells", index)
    content = first_element(cell, "p")
    if name == "id":
        content = F.when(content.isNotNull(), first_element(cell, "a"))
    parse = named_time if name.endswith("_time") else empty_if_null
    return parse(text_of(content)).alias(name)
