"""Parse and filter general ledger lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import posting_date
from lanetally.functions.numbers import accounting_amount
from lanetally.functions.text import is_not_blank, trimmed
from lanetally.operators.rows import latest_per_key
from lanetally.operators.screening import ValidationResult, validate_lines
from lanetally.period import REPORTING_WINDOW, DateWindow
from lanetally.programme import (
    ACCOUNTS,
    AGENCY,
    ALL_AGENCIES,
    ALL_TYPES,
    CAMERA_TYPES,
    RED_LIGHT,
    resolve_camera_types,
)
from lanetally.sources.landing import LEDGER_COLUMNS, LINE_VERSION, LandingZone

ENTRY_KEY = ("journal_entry_no", "account_no")

_COLUMN_PARSERS = {"ledger_posting_date": posting_date, "amount": accounting_amount}


def parse_programme_ledger(
    lines: DataFrame, cam_type: str = ALL_TYPES
) -> ValidationResult:
    """Parse and validate all versions of the ledger lines for one or all camera programmes.

    Accounts are filtered as a set, so lines on the shared account are not duplicated.
    """
    programmes = resolve_camera_types(cam_type, CAMERA_TYPES)
    accounts = sorted(
        {account for programme in programmes for account in ACCOUNTS[programme]}
    )
    validated = validate_lines(
        lines.filter(
            trimmed("legacy_account_no").isin(accounts) & _matches_agency(AGENCY)
        ),
        "ledger_lines",
        {
            "no journal entry": is_not_blank("journal_entry_no"),
            "no account": is_not_blank("account_no"),
            "unreadable posting date": posting_date("ledger_posting_date").isNotNull(),
            "unreadable or oversized amount": accounting_amount("amount").isNotNull(),
        },
        day=posting_date("ledger_posting_date"),
    )
    return validated.select(*_typed_columns(), *LINE_VERSION)


def get_ledger_detail(
    lines: DataFrame, account: str, agency: str, window: DateWindow
) -> DataFrame:
    """Return the latest line for each transaction on an account. Unparseable amounts become null."""
    filtered_lines = (
        lines.filter(
            (trimmed("legacy_account_no") == account) & _matches_agency(agency)
        )
        .select(*LINE_VERSION, *_typed_columns())
        .filter(window.contains(F.col("ledger_posting_date")))
    )
    return latest_per_key(filtered_lines, [*ENTRY_KEY, "trx_no"], LINE_VERSION).drop(
        "fetched_at"
    )


def general_ledger_detail(
    spark: SparkSession,
    landing_dir: str,
    account: str = ACCOUNTS[RED_LIGHT][0],
    agency: str = ALL_AGENCIES,
    window: DateWindow = REPORTING_WINDOW,
) -> DataFrame:
    """Return the cleaned ledger detail for one legacy account (red-light penalties by default)."""
    lines = LandingZone(spark, landing_dir).read_days("ledger_lines", window)
    return get_ledger_detail(lines, account, agency, window)


def _typed_columns() -> list[Column]:
    return [
        _COLUMN_PARSERS.get(name, trimmed)(name).alias(name) for name in LEDGER_COLUMNS
    ]


def _matches_agency(agency: str) -> Column:
    return (
        F.lit(True)
        if agency == ALL_AGENCIES
        else trimmed("agency_or_category") == agency
    )
