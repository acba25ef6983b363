"""Test token counts and token files against the tokenizer libraries run on unsplit texts."""

import json
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from lanetally.llm import queries, varbyte
from lanetally.llm.encoding import Encoder, TokenizerFile, nowhere
from lanetally.llm.tasks import slice_by_bytes
from lanetally.llm.token_counts import count_tokens
from lanetally.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    write_table,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'!<=7é語語。、の\n▁Σİ🙂\u0301\u0338",
    *["  ", " ", "the", "Word", "'s", "'ll", "<|endoftext|>", "<s>", "...", "ра"],
]
ROWS = EDGE_CASE_DOCUMENTS + [
    document(n * 7 % 31, generate_text(n, n * 40)) for n in range(31)
]


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir) -> dict:
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    texts = {row["doc_id"]: row["text"] or "" for row in ROWS}
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_segmented_encoding_matches_full_text_for_any_batch_size(tokenizer_dir, name):
    rng = random.Random(name)
    path = str(tokenizer_dir / name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    if name.endswith(".json"):
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
        expected = [encoding.ids for encoding in encodings]
    else:
        expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)

    encoder = Encoder(TokenizerFile.read(path))
    assert encoder.cut_rule is not nowhere
    for count, batch_bytes in ((0, 9), (20, 1), (200, 17), (1500, 1 << 20)):
        subset = pa.array(texts)[:count]
        ids, lengths = encoder.ids(subset, batch_bytes)
        assert ids.tolist() == [
            token for token_ids in expected[:count] for token in token_ids
        ]
        assert lengths.tolist() == [len(token_ids) for token_ids in expected[:count]]
        assert encoder.lengths(subset, batch_bytes).tolist() == lengths.tolist()


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splits_long_text_without_spaces(tokenizer_dir, monkeypatch, name):
    rng = random.Random(0)
    letters = [*map(chr, range(0x4E00, 0x4F00)), *"のはです"]
    text = "\n".join(
        "".join(rng.choices(letters, k=40)) + end for end in "。の」語" * 500
    )
    encoder = Encoder(TokenizerFile.read(name))
    max_lengths = []
    (expected,), encode = encoder._encode([encoder._lead + text]), encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda texts: max_lengths.append(max(map(len, texts))) or encode(texts),
    )
    assert (
        encoder.ids(pa.array([text]), 10_000)[0].tolist() == expected
        and max(max_lengths) < 100
    )


def test_does_not_split_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"d": 0, " ": 1, "d ": 2}, [("d", " ")]))
    encoder = Encoder(TokenizerFile(".json", tokenizer.to_str().encode()))
    assert encoder.cut_rule is nowhere
    assert encoder.ids(pa.array(["d d", "d"]), 2)[0].tolist() == [2, 0, 0]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["aaaa", "é", "", "b" * 20, "cc", "dddd", "e"])
    assert list(slice_by_bytes(texts, 6)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
        slice(6, 7),
    ]


def test_counts_tokens_for_every_row(spark, tmp_path, ids_of):
    write_table(tmp_path / "documents.parquet", ROWS, DOCUMENT_SCHEMA)
    sizes = [(row["doc_id"], len((row["text"] or "").encode())) for row in ROWS]
    expected = [(n, size, len(ids_of[n]), len(ids_of[n]) > 2048) for n, size in sizes]
    actual = queries.token_counts(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1001])
def test_variable_length_integers_round_trip(count):
    boundary_values = np.uint32(
        [0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1]
    )
    values = np.random.default_rng(count).choice(boundary_values, count)
    assert np.array_equal(varbyte.decode(*varbyte.encode(values), count), values)


def test_control_bytes_encode_value_widths():
    control, data = varbyte.encode(np.uint32([1, 0x0302, 0x060504, 7]))
    assert (control.tolist(), data.tolist()) == ([0b00_10_01_00], [1, 2, 3, 4, 5, 6, 7])


def test_token_files_round_trip_in_id_order(spark, tmp_path, ids_of, many_partitions):
    write_table(tmp_path / "documents.parquet", ROWS, DOCUMENT_SCHEMA)
    output_dir = tmp_path / "token files"
    index_df = queries.token_file_index(spark, str(tmp_path), str(output_dir))
    (output_dir / "tokens-000000-lost-attempt.bin").write_bytes(b"TOKV")

    expected, token_stream = [], []
    for doc_id in sorted(
        (row["doc_id"] for row in ROWS), key=lambda n: (n is not None, n)
    ):
        ids = [*ids_of[doc_id], queries.EOS_TOKEN_ID]
        expected.append(
            (doc_id, len(token_stream), len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        token_stream += ids
    assert [
        tuple(row) for row in sorted(index_df.collect(), key=lambda row: row.start)
    ] == expected

    manifest = json.loads((output_dir / "manifest.json").read_text())
    counts = Counter(token_stream)
    assert manifest["id_of_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    files = [output_dir / file["name"] for file in manifest["files"]]
    assert len(files) > 1 and sum(file.stat().st_size for file in files) < 1.5 * len(
        token_stream
    )

    # Truncate the file to simulate corruption.
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, str(output_dir)).count()


def test_empty_input_produces_no_tokens(spark, table, tmp_path, tokenizer_dir):
    empty_df = table([])
    output_dir = str(tmp_path / "tokens")
    assert count_tokens(empty_df, queries.TOKENIZER_FILE).collect() == []
    write_token_files(empty_df, output_dir, queries.TOKENIZER_FILE, 1)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, output_dir, queries.TOKENIZER_FILE, 1)
