"""Parse officer decisions and reject reasons from the daily speed camera review workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import numeric_date
from lanetally.functions.delimited import (
    split_lines,
    split_tsv_line,
    get_cell_by_header,
)
from lanetally.functions.numbers import decimal_number, whole_number
from lanetally.functions.text import is_not_blank, null_if_empty
from lanetally.operators.rows import latest_per_key
from lanetally.operators.screening import ValidationResult, validate_records
from lanetally.period import ALL_DATES, DateWindow
from lanetally.quarantine import quarantine_rejects
from lanetally.sources.landing import FILE_VERSION, read_landing_table
from lanetally.sources.sheets import cell, parse_data_lines

# Column headers of the reasons sheet, whose column order varies.
REASON_HEADING = "Reject Reason Factors"
COUNT_HEADINGS = {
    "pd_review": "PD Review",
    "supervisor_review": "Supervisor Review",
    "total": "Total Count",
}

_ACTION_PREAMBLE_LINES = 3
_ACTION_CELL_COUNT = 9


def answered_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return the workbooks whose actions sheet has a header, with ``report_date`` as ``date``.

    A day without reviews has no actions and no reasons sheet, which is not an error.
    """
    header = split_tsv_line(
        F.get(split_lines("actions_sheet"), _ACTION_PREAMBLE_LINES - 1)
    )
    valid_workbooks = workbooks.filter(F.array_size(header) == _ACTION_CELL_COUNT)
    return valid_workbooks.withColumnRenamed("report_date", "date")


def parse_actions(workbooks: DataFrame) -> ValidationResult:
    """Parse officer decisions from the latest complete workbook for each district and day.

    A workbook without a reasons sheet was truncated, so its actions are ignored as well.
    """
    complete_workbooks = workbooks.filter(F.col("reasons_sheet").isNotNull())
    # If a workbook's sheets landed separately, it has two rows and the later one has both sheets.
    version_columns = (*FILE_VERSION, "actions_sheet")
    latest_workbooks = latest_per_key(
        complete_workbooks, ["client_code", "report_date"], version_columns
    )
    lines = parse_data_lines(
        latest_workbooks,
        "officer_workbooks",
        "actions_sheet",
        preamble=_ACTION_PREAMBLE_LINES,
        footer=1,
        width=_ACTION_CELL_COUNT,
        day=F.col("report_date"),
    )
    return lines.select(
        "client_code",
        "report_date",
        "line_no",
        numeric_date(cell(0)).alias("action_date"),
        null_if_empty(cell(1)).alias("queue"),
        null_if_empty(cell(2)).alias("officer_name"),
        whole_number(cell(3)).alias("reviewed"),
        whole_number(cell(4)).alias("accepted"),
        whole_number(cell(5)).alias("rejected"),
        decimal_number(cell(6)).alias("percent_accepted"),
        decimal_number(cell(8)).alias("percent_rejected"),
    )


def parse_reject_reasons(workbooks: DataFrame) -> ValidationResult:
    """Parse all versions of each reason's counts. A missing header rejects the entire sheet."""
    required_headers = F.lit([REASON_HEADING, *COUNT_HEADINGS.values()])
    header_line = F.get(split_lines("reasons_sheet"), 1)
    workbooks_with_reasons = workbooks.filter(F.col("reasons_sheet").isNotNull())
    sheets = validate_records(
        workbooks_with_reasons.withColumn("header", split_tsv_line(header_line)),
        "officer_workbooks",
        {
            "heading missing": F.array_size(F.array_except(required_headers, "header"))
            == 0
        },
        origin=F.col("file_id"),
        day=F.col("report_date"),
        record=header_line,
    )

    reason = get_cell_by_header("cells", "header", REASON_HEADING)
    lines = parse_data_lines(
        sheets.rows,
        "officer_workbooks",
        "reasons_sheet",
        preamble=2,
        footer=1,
        width=F.array_size("header"),
        day=F.col("report_date"),
        require={"no reason": is_not_blank(reason)},
    )
    return lines.after(sheets).select(
        "client_code",
        F.col("report_date").alias("date"),
        reason.alias("reject_reason"),
        *(
            whole_number(get_cell_by_header("cells", "header", header)).alias(name)
            for name, header in COUNT_HEADINGS.items()
        ),
        *FILE_VERSION,
        "line_no",
    )


def officer_actions(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = ALL_DATES,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return decisions per officer, queue and day, quarantining malformed lines."""
    workbooks = read_landing_table(spark, landing_dir, "officer_workbooks")
    actions = parse_actions(workbooks.filter(window.contains(F.col("report_date"))))
    return quarantine_rejects(actions, quarantine_dir)
