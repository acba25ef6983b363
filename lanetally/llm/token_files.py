"""Read and write token IDs as compact binary files, sorted by document ID.

Token IDs are stored as their frequency rank in the corpus, so the most frequent take one byte. An
output folder contains ``manifest.json`` (the rank-to-ID mapping and the ordered file list) and one
file per task. Each file is a sequence of blocks, with all numbers little-endian::

    header    "TOKV", uint64 document, token and data byte counts, uint32 CRC32 of the block body
    index     per document: int64 doc_id, uint8 1 if doc_id is not null, int64 token count
    control   one byte per four tokens
    data      the ranks, one to four bytes each

Each task attempt writes to a unique file name and the manifest is written last, so orphan files
from failed or duplicate attempts are never read.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.files import Folder
from lanetally.llm import varbyte
from lanetally.llm.encoding import TokenizerFile, encoder_for
from lanetally.llm.tasks import (
    slice_by_bytes,
    ship_package,
    make_text_udf,
    sanitize_text_column,
)
from lanetally.llm.texts import lengths_to_offsets, get_string_buffers
from lanetally.scratch import materialize

MANIFEST_FILE = "manifest.json"

_MAGIC = b"TOKV"
_HEADER_STRUCT = struct.Struct("<4sQQQI")
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 16_000_000,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token IDs to a new ``folder``.

    Texts are tokenized once and materialized. The IDs are then counted, sorted by document and
    re-encoded into files of about ``tokens_per_file`` tokens, or smaller files if that would leave
    cores idle. ``folder`` must be on shared storage that Arrow supports: a mounted file system,
    HDFS, S3 or GCS.

    Null or empty text is encoded as ``end_id`` alone. Null document IDs sort first. Duplicate rows
    are all written, and rows with the same ``doc_id`` are ordered by a hash of their tokens. Empty
    input produces a manifest with no files.
    """
    spark = documents.sparkSession
    source = TokenizerFile.read(tokenizer_path)
    output_folder = Folder(spark, folder)
    if output_folder.exists(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds token files")
    id_type = np.min_scalar_type(max(encoder_for(source).vocabulary_size, end_id))
    encode_udf = make_text_udf(
        spark, partial(_encode_texts, source, end_id, id_type), "binary"
    )
    encoded_df = documents.select(
        F.col("doc_id").cast("long"), encode_udf(sanitize_text_column()).alias("ids")
    )
    encoded_df = materialize(encoded_df, compression="zstd")

    id_of_rank, n_tokens = _ids_by_frequency(encoded_df, id_type)
    write_partition = partial(_write_token_file, output_folder.uri, id_type, id_of_rank)
    sort_keys = "doc_id", F.xxhash64("ids")
    n_files = max(
        n_tokens // tokens_per_file + 1, spark.sparkContext.defaultParallelism
    )
    files_df = (
        encoded_df.repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "place int, name string, n_tokens long")
    )
    # Safe to collect: there is at most one row per partition.
    file_entries = [
        {"name": name, "n_tokens": n_tokens}
        for _, name, n_tokens in sorted(files_df.collect())
    ]
    manifest = {
        "end_id": end_id,
        "files": file_entries,
        "id_of_rank": id_of_rank.tolist(),
    }
    output_folder.publish_text(MANIFEST_FILE, json.dumps(manifest))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each document, using one task per file.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token IDs as
    little-endian unsigned 32-bit integers. A corrupt or truncated file raises an error.
    """
    input_folder = Folder(spark, folder)
    manifest = json.loads(input_folder.read_text(MANIFEST_FILE))
    id_of_rank = np.array(manifest["id_of_rank"], "<u4")
    uris = [f"{input_folder.uri}/{file['name']}" for file in manifest["files"]]
    file_offsets = [0, *accumulate(file["n_tokens"] for file in manifest["files"])]

    def read_partition(batches):
        for i in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            yield from _read_token_file(
                uris[i], file_offsets[i], file_offsets[i + 1], id_of_rank
            )

    ship_package(spark)
    file_indices_df = spark.range(len(uris), numPartitions=max(len(uris), 1))
    return file_indices_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_texts(
    source: TokenizerFile, end_id: int, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    ids, lengths = encoder_for(source).ids(texts)
    terminated_ids = np.insert(ids, np.cumsum(lengths), end_id).astype(id_type)
    return _split_ids_by_document(terminated_ids, lengths_to_offsets(lengths + 1))


def _split_ids_by_document(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [ids[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _ids_by_frequency(
    encoded_df: DataFrame, id_type: np.dtype
) -> tuple[np.ndarray, int]:
    """Return the distinct token IDs by descending frequency, and the total token count.

    The number of rows collected to the driver is bounded by the vocabulary size.
    """

    def count_ids(batches):
        for block in _split_batches_by_size(batches):
            counts = np.bincount(get_string_buffers(block["ids"])[1].view(id_type))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    counts_df = (
        encoded_df.select("ids")
        .mapInArrow(count_ids, "id long, n long")
        .groupBy("id")
        .sum("n")
    )
    ranked = sorted((-count, token_id) for token_id, count in counts_df.collect())
    return np.array([token_id for _, token_id in ranked], np.uint32), -sum(
        neg_count for neg_count, _ in ranked
    )


def _split_batches_by_size(batches) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["ids"])
    )


def _write_token_file(
    folder_uri: str, id_type: np.dtype, id_of_rank: np.ndarray, batches
) -> Iterator[pa.RecordBatch]:
    blocks = _split_batches_by_size(batches)
    first_block = next(blocks, None)
    if first_block is None:
        return
    rank_of_id = np.zeros(int(id_of_rank.max()) + 1, np.uint32)
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))

    partition_id = TaskContext.get().partitionId()
    n_tokens = 0
    file_name = f"tokens-{partition_id:06d}-{uuid4().hex}.bin"
    file_system, path = _resolve_file_system(folder_uri)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for block in chain([first_block], blocks):
            offsets, id_bytes = get_string_buffers(block["ids"])
            ranks = rank_of_id.take(id_bytes.view(id_type))
            file.write(
                _pack_block(
                    block["doc_id"], np.diff(offsets) // id_type.itemsize, ranks
                )
            )
            n_tokens += len(ranks)
    yield pa.record_batch(
        {"place": np.int32([partition_id]), "name": [file_name], "n_tokens": [n_tokens]}
    )


def _pack_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    index = np.empty(len(lengths), _INDEX_DTYPE)
    index["doc_id"] = doc_ids.fill_null(0).to_numpy()
    index["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    index["n_tokens"] = lengths
    control, data = varbyte.encode(ranks)
    body = b"".join(section.tobytes() for section in (index, control, data))
    return (
        _HEADER_STRUCT.pack(_MAGIC, len(index), len(ranks), len(data), zlib.crc32(body))
        + body
    )


def _read_token_file(
    uri: str, start: int, end: int, id_of_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for index, ranks in _read_blocks(uri):
        offsets = lengths_to_offsets(index["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": _split_ids_by_document(id_of_rank.take(ranks), offsets),
            }
        )
        start += len(ranks)
    if start != end:
        raise OSError(f"{uri} does not hold the tokens that the manifest lists")


def _read_blocks(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document index and decoded ranks of each block in a file."""
    file_system, path = _resolve_file_system(uri)
    with file_system.open_input_stream(path) as file:
        while len(header := file.read(_HEADER_STRUCT.size)) == _HEADER_STRUCT.size:
            magic, n_documents, n_tokens, n_data_bytes, checksum = (
                _HEADER_STRUCT.unpack(header)
            )
            section_sizes = (
                n_documents * _INDEX_DTYPE.itemsize,
                varbyte.count_control_bytes(n_tokens),
                n_data_bytes,
            )
            if (
                magic != _MAGIC
                or zlib.crc32(body := file.read(sum(section_sizes))) != checksum
            ):
                raise OSError(f"{uri} has a damaged block")
            index, control, data = np.split(
                np.frombuffer(body, np.uint8), np.cumsum(section_sizes[:2])
            )
            yield index.view(_INDEX_DTYPE), varbyte.decode(control, data, n_tokens)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for ``uri``, mapping Hadoop's s3a scheme to s3."""
    return FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)
