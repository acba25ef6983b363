"""Record validation: split records into valid rows and rejects tagged with a reason."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.operators.rows import union_all
from lanetally.scratch import cached, materialize

REJECT_SCHEMA = (
    "origin string, position string, fetched_at timestamp_ntz, date date, reason string, "
    "kept boolean, record string, source string"
)

Projection = Sequence[Column | str]


@dataclass(frozen=True)
class ValidationStep:
    """The parsed ``records`` to validate and a ``reject`` callable that builds the reject columns."""

    records: DataFrame
    reject: Callable[[], dict[str, Column]]

    def rejects(self) -> DataFrame:
        columns = (column.alias(name) for name, column in self.reject().items())
        return self.records.select(*columns).filter(F.col("reason").isNotNull())


@dataclass(frozen=True)
class ValidationResult:
    """Valid ``rows`` and the validation steps (``screenings``) that produced them.

    ``projections`` lists the selects that derive ``rows`` from the last step's valid records, or is
    None if the rows were derived in any other way.
    """

    rows: DataFrame
    screenings: tuple[ValidationStep, ...]
    projections: tuple[Projection, ...] | None = None

    @property
    def rejects(self) -> DataFrame:
        """All rejects, in ``REJECT_SCHEMA``. Built lazily, as most callers only need the rows."""
        return union_all(step.rejects() for step in self.screenings)

    def parsed_once(self) -> AbstractContextManager:
        """Return a context that caches the records, so rows and rejects share one scan and parse."""
        return _cache_records(self.screenings)

    @contextmanager
    def written_once(self) -> Iterator[ValidationResult]:
        """Like ``parsed_once``, but materialize the rows to a table that outlives the context.

        If the rows are plain projections, the last step needs no cache: its rejects are stored in
        an extra column. The projections then also run on rejected records and must not raise on them.
        """
        if self.projections is None:
            with self.parsed_once():
                yield self.with_rows(materialize(self.rows))
            return
        *previous_steps, last_step = self.screenings
        reject_cols = last_step.reject()
        reject_struct = F.struct(
            *(column.alias(name) for name, column in reject_cols.items())
        )
        flagged_df = last_step.records.withColumn(
            "_reject", F.when(reject_cols["reason"].isNotNull(), reject_struct)
        )
        for projection in self.projections:
            flagged_df = flagged_df.select(*projection, "_reject")
        with _cache_records(previous_steps):
            flagged_df = materialize(flagged_df)
            valid_df = flagged_df.filter(
                F.isnull("_reject.reason") | F.col("_reject.kept")
            ).drop("_reject")
            stored_step = ValidationStep(
                flagged_df,
                lambda: {name: F.col("_reject")[name] for name in reject_cols},
            )
            yield ValidationResult(valid_df, (*previous_steps, stored_step))

    def with_rows(self, df: DataFrame) -> ValidationResult:
        """Return a result with the same rejects and ``df``, derived from the valid rows, as its rows."""
        return ValidationResult(df, self.screenings)

    def select(self, *columns: Column | str) -> ValidationResult:
        projections = None if self.projections is None else (*self.projections, columns)
        return ValidationResult(
            self.rows.select(*columns), self.screenings, projections
        )

    def after(self, upstream: ValidationResult) -> ValidationResult:
        """Return a result that also includes the rejects of an ``upstream`` validation."""
        return replace(self, screenings=upstream.screenings + self.screenings)

    @staticmethod
    def union(results: Sequence[ValidationResult]) -> ValidationResult:
        steps = tuple(step for result in results for step in result.screenings)
        return ValidationResult(union_all(result.rows for result in results), steps)


def validate_records(
    df: DataFrame,
    source: str,
    require: Mapping[str, Column],
    *,
    origin: Column,
    record: Column,
    position: Column | None = None,
    day: Column | None = None,
    expect: Mapping[str, Column] | None = None,
) -> ValidationResult:
    """Validate records, keeping those that meet every condition in ``require``.

    Both ``require`` and ``expect`` map a reject reason to a condition that must hold; a null
    condition counts as a failure. Each reject has its first failure reason, its source id or path
    (``origin``), its ``position`` in that source, its ``day`` and the raw ``record``. A record
    that fails only ``expect`` conditions is reported as a reject but stays in the valid rows.
    """
    is_valid = reduce(operator.and_, require.values())

    def build_reject_columns() -> dict[str, Column]:
        checks = {**require, **(expect or {})}
        reasons = (
            F.when(~passed.eqNullSafe(True), reason)
            for reason, passed in checks.items()
        )
        fetched_at = F.col("fetched_at") if "fetched_at" in df.columns else F.lit(None)
        return {
            "origin": origin.cast("string"),
            "position": F.lit(position).cast("string"),
            "fetched_at": fetched_at.cast("timestamp_ntz"),
            "date": F.lit(day).cast("date"),
            "reason": F.coalesce(*reasons),
            "kept": is_valid.eqNullSafe(True),
            "record": record,
            "source": F.lit(source),
        }

    return ValidationResult(
        df.filter(is_valid), (ValidationStep(df, build_reject_columns),), projections=()
    )


def validate_lines(
    lines_df: DataFrame,
    source: str,
    require: Mapping[str, Column],
    *,
    day: Column,
    expect: Mapping[str, Column] | None = None,
) -> ValidationResult:
    """Run ``validate_records`` on landed lines keyed by ``line_id``, serializing rejects as JSON."""
    record = F.to_json(F.struct(*lines_df.columns))
    return validate_records(
        lines_df,
        source,
        require,
        origin=F.col("line_id"),
        record=record,
        day=day,
        expect=expect,
    )


@contextmanager
def _cache_records(screenings: Sequence[ValidationStep]) -> Iterator[None]:
    with ExitStack() as stack:
        for step in screenings:
            stack.enter_context(cached(step.records))
        yield
