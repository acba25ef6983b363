"""Compute term and document frequencies per language and source with Arrow compute kernels."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.llm.tasks import (
    BATCH_BYTES,
    slice_by_bytes,
    prepare_text_tasks,
    sanitize_text_column,
)

# Matches one or more non-letter ASCII characters.
SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

_KEY_COLUMNS = ["lang", "source", "term"]
_COUNTS_SCHEMA = (
    "lang string, source string, term string, n_uses long, n_documents long"
)
_MAX_PENDING_BYTES = 32 << 20


def count_terms(documents: DataFrame) -> DataFrame:
    """Return ``n_uses`` and ``n_documents`` per ``lang``, ``source`` and ``term``.

    ASCII letters are lowercased. A null text, language or source is treated as an empty string.
    Every (language, source) group also gets a placeholder row for the empty term, so that groups
    with no terms still appear; ignore its counts. Counts are pre-aggregated before the shuffle and
    the result is partitioned by language and term, so large sources and frequent terms do not
    cause skew.
    """
    prepare_text_tasks(documents.sparkSession)
    texts_df = documents.select(
        *(sanitize_text_column(name).alias(name) for name in ("lang", "source", "text"))
    )
    partial_counts_df = texts_df.mapInArrow(
        _compute_partial_counts, _COUNTS_SCHEMA
    ).repartition("lang", "term")
    return partial_counts_df.groupBy(_KEY_COLUMNS).agg(
        *(F.sum(c).alias(c) for c in ("n_uses", "n_documents"))
    )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            count_func = (
                _count_batch_terms
                if row_slice.stop - row_slice.start > 1
                else _count_terms_in_chunks
            )
            pending.append(count_func(batch[row_slice]))
            if sum(counts.nbytes for counts in pending) >= _MAX_PENDING_BYTES:
                yield from _merge_counts(pending)
                pending = []
    if pending:
        yield from _merge_counts(pending)


def _count_terms_in_chunks(
    row: pa.RecordBatch, piece_bytes: int = BATCH_BYTES
) -> pa.Table:
    """Count one text's terms in chunks split at separators, as terms take far more memory than text."""
    text_bytes = memoryview(row["text"][0].as_buffer())
    separator = re.compile(SEPARATOR_PATTERN.encode())
    chunk_counts, start = [], 0
    while not chunk_counts or start < len(text_bytes):
        match = separator.search(text_bytes, start + piece_bytes)
        end, next_start = match.span() if match else (len(text_bytes), len(text_bytes))
        chunk = pa.array([bytes(text_bytes[start:end])]).cast(row["text"].type)
        chunk_counts.append(
            _count_batch_terms(row.drop_columns("text").append_column("text", chunk))
        )
        start = next_start
    counts = pa.Table.from_batches(_merge_counts(chunk_counts)).drop_columns(
        "n_documents"
    )
    return counts.append_column("n_documents", pa.repeat(1, len(counts)))


def _count_batch_terms(batch: pa.RecordBatch) -> pa.Table:
    # Prepend a space so that every text produces the empty placeholder term.
    space, empty = (pa.scalar(text, batch["text"].type) for text in (" ", ""))
    texts = pc.binary_join_element_wise(space, pc.ascii_lower(batch["text"]), empty)
    term_lists = pc.split_pattern_regex(texts, SEPARATOR_PATTERN)
    terms = term_lists.flatten().dictionary_encode()
    occurrences = pa.table(
        {"row": pc.list_parent_indices(term_lists), "term": terms.indices}
    )
    doc_counts = occurrences.group_by(["row", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )

    encoded = {name: batch[name].dictionary_encode() for name in ("lang", "source")}
    for name, values in encoded.items():
        doc_counts = doc_counts.append_column(
            name, values.indices.take(doc_counts["row"])
        )
    totals = doc_counts.group_by(_KEY_COLUMNS, use_threads=False).aggregate(
        [("count_all", "sum"), ("row", "count")]
    )
    decoded_keys = {
        name: v.dictionary.take(totals[name])
        for name, v in (encoded | {"term": terms}).items()
    }
    return pa.table(
        decoded_keys
        | {"n_uses": totals["count_all_sum"], "n_documents": totals["row_count"]}
    )


def _merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(partial_counts).group_by(_KEY_COLUMNS, use_threads=False)
    totals = grouped.aggregate([("n_uses", "sum"), ("n_documents", "sum")])
    totals = totals.select([*_KEY_COLUMNS, "n_uses_sum", "n_documents_sum"])
    return totals.rename_columns(partial_counts[0].column_names).to_batches()
