"""Queries that run each operator with production settings on the full tables of a corpus.

The corpus directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.llm.decontamination import flag_contaminated
from lanetally.llm.divergence import audit_sources
from lanetally.llm.language import fit_language_model, identify_language
from lanetally.llm.main_text import extract_main_text
from lanetally.llm.near_duplicates import find_near_duplicate_groups
from lanetally.llm.packing import pack_sequences, compute_training_costs
from lanetally.llm.personal_data import PII_DETECTORS, find_personal_data
from lanetally.llm.quality_classifier import fit_quality_model, score_quality
from lanetally.llm.quality_rules import apply_quality_rules
from lanetally.llm.secret_scan import find_secrets
from lanetally.llm.token_counts import count_tokens
from lanetally.llm.token_files import read_token_files, write_token_files
from lanetally.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
LANGUAGE_VOCABULARY_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
TOKEN_LIMIT = 2048
SEQUENCE_COSTS = compute_training_costs([512, 1024, 2048, 4096])
QUALITY_SCORE_THRESHOLD = 0.7


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(read_table(spark, corpus_dir, "documents"), TOKENIZER_FILE)
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of three-word shingles."""
    documents = read_table(spark, corpus_dir, "documents")
    return find_near_duplicate_groups(documents, shingle_words=3, similarity=0.85)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of four folds held out.

    The only metadata feature is the log2 bucket of the recorded size, so the model cannot score
    a language or source by its name.
    """
    documents = read_table(spark, corpus_dir, "documents")
    documents = documents.withColumn("size_class", F.floor(F.log2("n_chars")))
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    scored = score_quality(
        documents, fit_quality_model(documents, labels, ["size_class"])
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the locations of secrets in each document, never their values. Each document is
    treated as a repository and its source as the owner."""

    def filter_secrets(field: str, value) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    documents = read_table(spark, corpus_dir, "documents")
    return find_secrets(documents, repository="doc_id", owner="source", keep=[]).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(_format_spans(filter_secrets("base", True)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in ("live", "example")),
    )


def token_file_index(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        output_dir,
        TOKENIZER_FILE,
        EOS_TOKEN_ID,
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two changed words."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its peer group's quality rules."""
    rule_results = apply_quality_rules(read_table(spark, corpus_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return rule_results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of three folds held out."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_language_model(documents.filter(~held_out), LANGUAGE_VOCABULARY_FILE)
    predictions = identify_language(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_words")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in training sequences of 512 to 4,096 tokens."""
    counts = count_tokens(read_table(spark, corpus_dir, "documents"), TOKENIZER_FILE)
    return pack_sequences(counts, SEQUENCE_COSTS)


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the locations of PII in each document, never the values. The per-kind counts and the
    digest cover only unobfuscated matches; ``spans`` also has kinds such as ``disguised_email``.
    """
    plain_spans = F.filter("personal_data", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        spans = F.filter(plain_spans, lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def add_kind_prefix(span: Column) -> Column:
        prefix = F.when(span["disguised"], "disguised")
        return span.withField("kind", F.concat_ws("_", prefix, span["kind"]))

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.name) for detector in PII_DETECTORS),
        F.sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(F.transform("personal_data", add_kind_prefix)).alias("spans"),
        (F.size("personal_data") - F.size(plain_spans))
        .cast("long")
        .alias("n_disguised"),
    )


def source_divergences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language and its 200 most distinctive terms."""
    return audit_sources(read_table(spark, corpus_dir, "documents"))


def _format_spans(spans: Column) -> Column:
    labels = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(labels, ",")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string maps to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
