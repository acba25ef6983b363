"""Pipeline that turns raw documents into a packing plan for training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last preserve their input columns, regardless
of name. Every stage reads long texts without truncation and accepts an empty DataFrame.
"""

import argparse
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.llm.decontamination import drop_contaminated
from lanetally.llm.language import fit_language_model, filter_by_language_score
from lanetally.llm.near_duplicates import drop_near_duplicates
from lanetally.llm.packing import pack_sequences
from lanetally.llm.queries import (
    LANGUAGE_VOCABULARY_FILE,
    SEQUENCE_COSTS,
    TOKENIZER_FILE,
    read_table,
)
from lanetally.llm.results import write_once
from lanetally.llm.secret_scan import redact_secrets
from lanetally.llm.token_counts import count_tokens
from lanetally.scratch import materialize, released_afterwards
from lanetally.session import build_session

SECRET_MARK = "[SECRET]"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the corpus languages.

    The model is trained on rows with a language label; unlabeled rows are still scored.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs, LANGUAGE_VOCABULARY_FILE)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% five-word shingle similarity).

    Duplicate rows are kept once. Texts without words are not considered duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing a ``benchmark`` passage, regardless of id. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted texts.

    All rows are kept, including duplicates, and null texts remain null.
    """
    redacted_df = redact_secrets(
        docs, repository="doc_id", owner="source", mark=SECRET_MARK
    )
    n_chars = F.when(F.col("text").contains(SECRET_MARK), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens plus an EOS token into sequences. A null text yields only EOS."""
    return pack_sequences(count_tokens(docs, TOKENIZER_FILE), SEQUENCE_COSTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    By default, each intermediate result is deleted once the next is written. With ``output_dir``,
    results are kept in ``<output_dir>/<stage>`` for ``read_result``, and reruns skip completed
    stages. Use a new ``output_dir`` whenever the corpus changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    cleanup = ExitStack()
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        previous_cleanup = cleanup
        cleanup = ExitStack()
        with previous_cleanup, released_afterwards():
            if output_dir:
                docs = write_once(
                    spark, f"{output_dir}/{name}", sf_dir.rstrip("/"), run_stage
                )
            else:
                docs = materialize(run_stage(), until=cleanup)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and plan its training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="shared folder for the result of each stage")
    args = parser.parse_args(argv)
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
