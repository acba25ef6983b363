"""Definitions of the seven reporting tables, with their keys and constraints.

The store enforces keys and types. To avoid data loss, it accepts strings over the maximum length
and unknown camera codes; the audits count those rows and the database publisher excludes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A column definition. ``references`` makes it a foreign key to that table's same-named key."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    references: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table with a primary key, partitioned by the date of ``dated_by`` if that is set.

    A ``traced`` table has lineage columns that identify each row's source download.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    dated_by: str | None = None
    traced: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def required(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key
        ]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def references(self) -> dict[str, Table]:
        return {
            field.name: field.references for field in self.fields if field.references
        }

    @property
    def rows_can_move(self) -> bool:
        """Whether an update can move a key to a different date partition."""
        return self.dated_by is not None and self.dated_by not in self.key

    def type_of(self, column: str) -> str:
        return next(field.type for field in self.fields if field.name == column)

    def day(self) -> Column:
        return F.to_date(self.dated_by)


def _string_field(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


CAM_LOCATIONS = Table(
    "cam_locations",
    (
        _string_field("location_code", 100),
        _string_field("locationdescription", 100, required=True),
        Field("lat", "decimal(6,4)"),
        Field("long", "decimal(6,4)"),
        _string_field("cam_type", 2, required=True),
        Field("effective_date", "date"),
        Field("last_record", "date"),
        Field("days_active", "int"),
        Field("speed_limit", "int"),
        Field("status", "boolean"),
    ),
    key=("location_code",),
)

VIOLATION_CATEGORIES = Table(
    "violation_categories",
    (Field("violation_cat", "int"), _string_field("description", 100)),
    key=("violation_cat",),
)

_CAMERA_FIELD = Field(
    "location_code", "string", max_length=100, references=CAM_LOCATIONS
)

TRAFFIC_COUNTS = Table(
    "traffic_counts",
    (_CAMERA_FIELD, Field("date", "date"), Field("count", "bigint")),
    key=("location_code", "date"),
    dated_by="date",
    traced=True,
)

VIOLATIONS = Table(
    "violations",
    (
        Field("date", "date"),
        _CAMERA_FIELD,
        Field("violation_cat", "int", references=VIOLATION_CATEGORIES),
        _string_field("details", 100),
        Field("count", "bigint", required=True),
    ),
    key=("date", "location_code", "violation_cat", "details"),
    dated_by="date",
    traced=True,
)

FINANCIAL = Table(
    "financial",
    (
        _string_field("journal_entry_no", 30),
        Field("ledger_posting_date", "date", required=True),
        _string_field("account_no", 50),
        _string_field("legacy_account_no", 50),
        Field("amount", "decimal(12,2)"),
        _string_field("source_journal", 50),
        _string_field("trx_reference", 50),
        _string_field("trx_description", 255),
        _string_field("user_who_posted", 50),
        _string_field("trx_no", 50),
        _string_field("vendor_id_or_customer_id", 50),
        _string_field("vendor_or_customer_name", 100),
        _string_field("document_no", 50),
        _string_field("trx_source", 50),
        _string_field("account_description", 255),
        _string_field("account_type", 50),
        _string_field("agency_or_category", 50),
    ),
    key=("journal_entry_no", "account_no"),
    dated_by="ledger_posting_date",
    traced=True,
)

AMBER_TIME_REJECTS = Table(
    "amber_time_rejects",
    (
        Field("event_number", "bigint"),
        _CAMERA_FIELD,
        Field("deployment_no", "bigint", required=True),
        Field("violation_date", "timestamp_ntz", required=True),
        Field("amber_time", "decimal(5,3)", required=True),
        _string_field("amber_reject_code", 100),
    ),
    key=("event_number",),
    dated_by="violation_date",
    traced=True,
)

REJECTIONS = Table(
    "rejections",
    (
        _string_field("client_code", 100),
        Field("date", "date"),
        _string_field("reject_reason", 100),
        Field("pd_review", "bigint"),
        Field("supervisor_review", "bigint"),
        Field("total", "bigint"),
    ),
    key=("client_code", "date", "reject_reason"),
    dated_by="date",
    traced=True,
)

LOOKUP_TABLES = (CAM_LOCATIONS, VIOLATION_CATEGORIES)
FACT_TABLES = (TRAFFIC_COUNTS, VIOLATIONS, FINANCIAL, AMBER_TIME_REJECTS, REJECTIONS)
CAMERA_FACT_TABLES = (TRAFFIC_COUNTS, VIOLATIONS, AMBER_TIME_REJECTS)

# In dependency order: each table comes after the tables it references.
ALL_TABLES = (*LOOKUP_TABLES, *FACT_TABLES)
