"""Detect secrets in text and classify them by how many repositories and owners share each value.

A value shared by many unrelated owners is treated as an example copied from documentation. A
random-looking value with few owners is probably a live credential. Values are compared by digest.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.llm.credentials import CANDIDATE_SCHEMA, candidates
from lanetally.llm.tasks import make_text_udf, sanitize_text_column
from lanetally.operators.rows import skew_join, with_column_evaluated_once
from lanetally.scratch import materialize


def find_secrets(
    documents: DataFrame,
    repository: str,
    owner: str,
    keep: Sequence[str] | None = None,
    **thresholds: int,
) -> DataFrame:
    """Add a ``secrets`` array column, ordered by start offset.

    Each element has ``kind``, the ``start`` and ``end`` of the match, the ``value_start`` and
    ``value_end`` of the value within it, and ``base, verdict, n_repositories, n_owners``.

    ``repository`` and ``owner`` are column names. The verdict is ``example`` if the value occurs
    in at least ``example_repositories`` (default 10) repositories across at least
    ``example_owners`` (default 5) owners, otherwise ``live`` if it looks random, otherwise
    ``weak``. Base kinds are always reported; other kinds are reported only if live. Only rows with
    candidates are shuffled. If ``keep`` is set, only those columns, the repository and the owner
    are retained from the input; texts are then scanned once and are neither written nor shuffled.

    Null or empty text has no secrets. A null owner or repository counts as one distinct value.
    Duplicate rows do not increase either count, so duplication cannot make a secret look harmless.
    Long texts are scanned in full, an existing ``secrets`` column is overwritten, and empty input
    produces empty output.
    """
    clean_df, candidate_df = _classify_candidates(
        documents, repository, owner, keep, **thresholds
    )
    clean_df = clean_df.withColumn(
        "secrets", F.array().cast(candidate_df.schema["secrets"].dataType)
    )
    row_with_secrets = F.col("row").withField("secrets", F.col("secrets"))
    return (
        clean_df.union(candidate_df)
        .select(row_with_secrets.alias("row"))
        .select("row.*")
    )


def redact_secrets(
    documents: DataFrame,
    repository: str,
    owner: str,
    mark: str = "[SECRET]",
    **thresholds: int,
) -> DataFrame:
    """Return all rows, replacing each value ``find_secrets`` reports in ``text`` with ``mark``.

    Overlapping values are replaced by a single ``mark``. Texts without secrets, including nulls,
    are unchanged.
    """

    def redact_batch(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), secrets.to_pylist())
        return pa.array(
            [_redact_spans(spans, text, mark) for text, spans in pairs], pa.string()
        )

    clean_df, candidate_df = _classify_candidates(
        documents, repository, owner, **thresholds
    )
    redact_udf = make_text_udf(documents.sparkSession, redact_batch, "string")
    redacted_row = F.col("row").withField(
        "text", redact_udf(sanitize_text_column("row.text"), "secrets")
    )
    return clean_df.select("row.*").union(
        candidate_df.select(redacted_row.alias("row")).select("row.*")
    )


def _classify_candidates(
    documents: DataFrame,
    repository: str,
    owner: str,
    keep: Sequence[str] | None = None,
    example_repositories: int = 10,
    example_owners: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those without candidates (``row``) and the rest (``row, secrets``)."""
    scan_udf = make_text_udf(
        documents.sparkSession, candidates, f"array<struct<{CANDIDATE_SCHEMA}>>"
    )
    columns = ["*"] if keep is None else dict.fromkeys([*keep, repository, owner])
    rows_df = documents.select(F.struct(*columns).alias("row"), "text")
    scanned_df = with_column_evaluated_once(
        rows_df, "found", scan_udf(sanitize_text_column())
    ).drop("text")
    if keep is not None:
        scanned_df = materialize(scanned_df)
    # Materialize the generated row IDs so they are stable across downstream reads and retries.
    candidate_df = scanned_df.filter(F.size("found") > 0).withColumn(
        "no", F.monotonically_increasing_id()
    )
    candidate_df = materialize(candidate_df)

    occurrences_df = candidate_df.select(
        "no",
        F.col("row")[owner].alias("owner"),
        F.col("row")[repository].alias("repository"),
        F.posexplode("found").alias("place", "candidate"),
    ).select("no", "owner", "repository", "place", "candidate.*")
    digest_counts_df = (
        occurrences_df.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )

    is_example = (F.col("n_repositories") >= example_repositories) & (
        F.col("n_owners") >= example_owners
    )
    verdict = (
        F.when(is_example, "example").when(F.col("random"), "live").otherwise("weak")
    )
    offset_columns = "start", "end", "value_start", "value_end"
    secret = F.struct(
        "kind", *offset_columns, "base", "verdict", "n_repositories", "n_owners"
    )
    reported_secret = F.when(
        F.col("base") | (verdict == "live"), F.struct("place", secret.alias("secret"))
    )
    secrets_df = (
        skew_join(
            occurrences_df, materialize(digest_counts_df), ["digest"], spread_by=["no"]
        )
        .withColumn("verdict", verdict)
        .groupBy("no")
        .agg(F.sort_array(F.collect_list(reported_secret))["secret"].alias("secrets"))
    )
    clean_df = scanned_df.filter(F.size("found") == 0).select("row")
    return clean_df, candidate_df.join(secrets_df, "no").select("row", "secrets")


def _redact_spans(spans: list[dict], text: str, mark: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (span["value_start"], span["value_end"]) for span in spans
    ):
        if start >= cursor:
            parts += [text[cursor:start], mark]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
