"""Parsers for the speed portal's JSON report definitions and their speed-camera picklists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.text import empty_if_null, split_label, trimmed
from lanetally.operators.rows import (
    first_per_key,
    latest_per_key,
    with_column_evaluated_once,
)
from lanetally.operators.screening import ValidationResult, validate_records
from lanetally.operators.selection import location_filter
from lanetally.programme import ALL_LOCATIONS
from lanetally.quarantine import quarantine_rejects
from lanetally.sources.landing import FILE_VERSION, read_landing_table
from lanetally.sources.lanes import parse_lanes

RESPONSE_SCHEMA = """
    Parameters array<struct<
        ParmDataType string, ParmDescription string, ParmName string, ParmTitle string,
        ParmValue string, ParmId bigint, ParmOrder bigint, ReportId bigint, SystemId bigint,
        ParmList array<struct<Value string, Description string>>
    >>,
    Definition struct<
        DisabledYn boolean, ReportId bigint, ReportOrder bigint, ReportVersion bigint,
        SystemId bigint, ClientId bigint, ReportName string, ReportDescription string,
        ReportFile string, StartDate string, EndDate string, ClientCode string, `User` string
    >,
    Message string,
    _corrupt_record string
"""

# Substrings of the Message field that identify an error response.
ERROR_MESSAGES = (
    "An error has occurred",
    "No HTTP resource was found that matches the request URI",
)

# The report that contains the camera picklist, and the picklist's title.
CAMERA_REPORT = "LOCATION PERFORMANCE DETAIL"
CAMERA_LIST_TITLE = "Violation Locations"


def parse_responses(definitions: DataFrame) -> ValidationResult:
    """Parse JSON bodies into the ``answer`` struct, rejecting malformed and error responses."""
    parsed = F.from_json("body", RESPONSE_SCHEMA, {"allowSingleQuotes": "false"})
    is_well_formed = (
        _is_single_json_object("body") & F.col("answer._corrupt_record").isNull()
    )
    is_error = empty_if_null("answer.Message").rlike("|".join(ERROR_MESSAGES))
    return validate_records(
        with_column_evaluated_once(definitions, "answer", parsed),
        "report_definitions",
        {"not a complete JSON object": is_well_formed, "error answer": ~is_error},
        origin=F.col("file_id"),
        record=F.col("body"),
    )


def parse_parameters(definitions: DataFrame) -> ValidationResult:
    """Return one row per parameter of each valid response."""
    responses = parse_responses(definitions)
    parameters_df = _explode_parameters(responses.rows).select(
        "file_id",
        "parameter_no",
        F.col("Definition.ReportName").alias("report_name"),
        F.col("Definition.DisabledYn").alias("disabled"),
        F.col("parameter.ParmId").alias("parm_id"),
        F.col("parameter.ParmTitle").alias("parm_title"),
        F.col("parameter.ParmDataType").alias("parm_data_type"),
        F.col("parameter.ParmDescription").alias("parm_description"),
        F.col("parameter.ParmValue").alias("parm_value"),
        F.array_size("parameter.ParmList").alias("option_count"),
    )
    return responses.with_rows(parameters_df)


def parse_picklists(definitions: DataFrame) -> ValidationResult:
    """Extract the location code and address from each camera picklist entry.

    Older downloads are included because retired cameras are removed from later picklists.
    """
    responses = _parse_camera_responses(definitions)
    label_parts = split_label("entry.Description")
    code = F.get(label_parts, 0)
    entries = validate_records(
        _explode_picklist_entries(
            responses.rows, F.col("parameter.ParmTitle") == CAMERA_LIST_TITLE
        ),
        "report_definitions",
        {
            "not one code and one address": F.array_size(label_parts) == 2,
            "no location code": code != "",
        },
        origin=F.col("file_id"),
        position=F.concat_ws(".", "parameter_no", "entry_no"),
        record=F.col("entry.Description"),
    )
    return entries.after(responses).select(
        "file_id",
        "parameter_no",
        "entry_no",
        "client_code",
        "fetched_at",
        code.alias("location_code"),
        F.get(label_parts, 1).alias("location"),
    )


def with_current_address(cameras: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add each camera's ``address`` from the first match in its district's latest picklists."""
    latest_df = latest_per_key(
        _parse_camera_responses(definitions).rows, ["client_code"], FILE_VERSION
    )
    entries_df = _explode_picklist_entries(
        latest_df, F.col("parameter.ParmDataType") == "PICKLIST"
    ).withColumns(
        {
            "location_code": F.col("entry.Value"),
            "address": F.get(split_label("entry.Description"), 1),
        }
    )
    join_keys = ["client_code", "location_code"]
    addresses_df = first_per_key(
        entries_df, join_keys, ["parameter_no", "entry_no"]
    ).select(*join_keys, "address")
    return cameras.join(addresses_df, join_keys, "left")


def report_parameters(
    spark: SparkSession,
    landing_dir: str,
    report_name: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return the parameters of one or all portal reports, quarantining invalid responses."""
    definitions = read_landing_table(spark, landing_dir, "report_definitions")
    if report_name:
        definitions = definitions.filter(F.col("report_name") == report_name)
    return quarantine_rejects(parse_parameters(definitions), quarantine_dir)


def current_report_definitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the latest valid definition for each district and report."""
    responses_df = parse_responses(
        read_landing_table(spark, landing_dir, "report_definitions")
    ).rows
    metadata_df = responses_df.select(
        "client_code",
        "report_name",
        *FILE_VERSION,
        F.col("answer.Definition.ReportId").alias("report_id"),
        F.col("answer.Definition.ReportVersion").alias("report_version"),
        F.col("answer.Definition.ReportDescription").alias("description"),
        F.col("answer.Definition.DisabledYn").alias("disabled"),
        F.array_size("answer.Parameters").alias("parameters"),
    )
    return latest_per_key(metadata_df, ["client_code", "report_name"], FILE_VERSION)


def speed_camera_picklist(
    spark: SparkSession, landing_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return speed-camera codes and addresses as listed, quarantining malformed entries."""
    definitions = read_landing_table(spark, landing_dir, "report_definitions")
    return quarantine_rejects(parse_picklists(definitions), quarantine_dir)


def speed_camera_address_lookup(
    spark: SparkSession, landing_dir: str, location: str = ALL_LOCATIONS
) -> DataFrame:
    """Return the current address of each speed camera in the lane reports, or null if unlisted."""
    lanes_df = parse_lanes(
        read_landing_table(spark, landing_dir, "lane_reports"), require_code=True
    ).rows
    cameras = (
        lanes_df.filter(location_filter(location))
        .select("client_code", "location_code")
        .distinct()
    )
    return with_current_address(
        cameras, read_landing_table(spark, landing_dir, "report_definitions")
    )


def _is_single_json_object(body_col: str) -> Column:
    """Check for trailing content, which ``from_json`` ignores. Arrays are parsed in full, so wrap
    the body in one, followed by a sentinel that the body cannot contain: its own MD5 hash.
    """
    sentinel = F.md5(body_col)
    json_array = F.concat(F.lit("["), body_col, F.lit(',"'), sentinel, F.lit('"]'))
    return trimmed(body_col).endswith("}") & (
        F.get_json_object(json_array, "$[1]") == sentinel
    )


def _parse_camera_responses(definitions: DataFrame) -> ValidationResult:
    return parse_responses(definitions.filter(F.col("report_name") == CAMERA_REPORT))


def _explode_parameters(responses_df: DataFrame) -> DataFrame:
    return responses_df.select(
        "client_code",
        *FILE_VERSION,
        "answer.Definition",
        F.posexplode("answer.Parameters").alias("parameter_no", "parameter"),
    ).withColumn("parameter_no", F.col("parameter_no") + 1)


def _explode_picklist_entries(
    responses_df: DataFrame, parameter_filter: Column
) -> DataFrame:
    picklists_df = _explode_parameters(responses_df).filter(parameter_filter)
    entries_df = picklists_df.select(
        "*", F.posexplode("parameter.ParmList").alias("entry_no", "entry")
    )
    return entries_df.withColumn("entry_no", F.col("entry_no") + 1)
