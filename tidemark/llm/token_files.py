"""Compressed token id files with random access to individual documents.

Each document is stored as its own Zstandard frame. Short frames compress poorly on their own, so all frames
share a dictionary trained on serialized id arrays. The folder layout is:

    dictionary.zdict    the compression dictionary
    tokens-NNNNN.bin    `MAGIC`, the bytes per id, the dictionary's SHA-256, then frames sorted by doc_id
    index/              Parquet: doc_id, start, n_tokens, shard, and the frame's offset and length
    manifest.json       the format, shard count, and dictionary and tokenizer hashes; written last
"""

from __future__ import annotations

import hashlib
import itertools
import json
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tidemark.files import Files
from tidemark.llm.arrays import RaggedArray, lengths_to_offsets
from tidemark.llm.task_files import create_file, open_file, require_empty_folder
from tidemark.llm.tasks import (
    DOC_ID_EXPR,
    TEXT,
    Columns,
    lean_execution,
    map_batches,
    map_texts,
    rebatch_by_text_size,
    written,
)
from tidemark.llm.tokenizing import Vocabulary
from tidemark.operators.joins import lookup

MAGIC = b"TOKZSTD1"

_INDEX_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, shard INT, offset BIGINT, length BIGINT"
# Maximum bytes of serialized ids per dictionary training sample. Longer documents are sampled at a pseudorandom offset.
_SAMPLE_BYTES = 2048
_BATCH_BYTES = 4 << 20

_log = logging.getLogger(__name__)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shards: int | None = None,
    dictionary_bytes: int = 110 << 10,
    dictionary_samples: int = 4000,
    level: int = 3,
) -> None:
    """Tokenize each text without truncation and write the ids to a new ``folder``, sorted by ascending ``doc_id``.

    shards: target number of files; defaults to the number of shuffle partitions.
    dictionary_samples: maximum number of documents to train the dictionary on, sampled by hash regardless of length.

    Null or empty text is encoded as just the end-of-document id. Null ids sort first. Rows with duplicate ids
    are all written, ordered by a hash of their text. Other columns are ignored. Empty input produces a valid
    folder with no shards.
    """
    spark = docs.sparkSession
    folder, texts = require_empty_folder(spark, folder), docs.selectExpr(
        DOC_ID_EXPR, TEXT
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    dictionary = _train_dictionary(
        texts, broadcast_vocabulary, dictionary_bytes, dictionary_samples, level
    )
    header = _build_header(vocabulary.id_bytes, dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        text_batches = rebatch_by_text_size(batches, _BATCH_BYTES)
        shard = TaskContext.get().partitionId()
        if (first_batch := next(text_batches, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        start, offset = 0, len(header)
        with create_file(folder, _shard_name(shard)) as file:
            file.write(header)
            for batch in itertools.chain([first_batch], text_batches):
                serialized_ids = broadcast_vocabulary.value.serialize(batch["text"])
                frames = [compressor.compress(ids) for ids in serialized_ids]
                file.write(b"".join(frames))
                starts = start + lengths_to_offsets(
                    [
                        len(ids) // broadcast_vocabulary.value.id_bytes
                        for ids in serialized_ids
                    ]
                )
                offsets = offset + lengths_to_offsets([len(frame) for frame in frames])
                start, offset = starts[-1], offsets[-1]
                yield batch["doc_id"], starts[:-1], np.diff(starts), [shard] * len(
                    batch
                ), offsets[:-1], np.diff(offsets)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts.repartitionByRange(
        *([shards] if shards else []), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_df = written(map_batches(sorted_df, write_shard, _INDEX_SCHEMA))
    shard_totals = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_starts = shard_totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias("before"),
    )
    global_index_df = lookup(index_df, written(shard_starts), ["shard"]).withColumn(
        "start", expr("before + start")
    )
    global_index_df.drop("before").write.parquet(f"{folder}/index")

    manifest = {
        "format": MAGIC.decode(),
        "shards": index_df.selectExpr("coalesce(max(shard) + 1, 0)").first()[0],
        "id_bytes": vocabulary.id_bytes,
        "end_id": vocabulary.end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(vocabulary.definition.encode()).hexdigest(),
    }
    fs = Files(spark, folder)
    fs.create_bytes(f"{folder}/dictionary.zdict", dictionary)
    fs.create_text(f"{folder}/manifest.json", json.dumps(manifest, indent=2))


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read the documents in ``folder`` as ``doc_id``, ``start``, ``n_tokens``, ``stored_bytes`` and ``ids``.

    ``start`` is the total token count of all preceding documents. A dictionary mismatch or corrupt frame fails the read.

    doc_ids: a DataFrame with a ``doc_id`` column; if given, only the frames of these documents are read.
    as_bytes: return ``ids`` as one binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    fs = Files(spark, folder)
    folder = fs.qualified(folder)
    manifest = json.loads(fs.read_text(f"{folder}/manifest.json"))
    dictionary = fs.read_bytes(f"{folder}/dictionary.zdict")
    id_bytes = manifest["id_bytes"]
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its manifest names"
        )
    header = _build_header(id_bytes, dictionary)

    def read_frames(entries: pa.RecordBatch) -> Iterator[bytes]:
        locations = zip(
            *(entries[name].to_pylist() for name in ("shard", "offset", "length")),
            strict=True,
        )
        for shard, shard_locations in itertools.groupby(
            locations, key=lambda location: location[0]
        ):
            with open_file(f"{folder}/{_shard_name(shard)}", buffer_bytes) as file:
                if file.read(len(header)) != header:
                    raise ValueError(
                        f"{_shard_name(shard)} was written with another dictionary"
                    )
                for _, offset, length in shard_locations:
                    file.seek(offset)
                    yield file.read(length)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            _, chunk_starts = np.unique(
                4
                * lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
                // _BATCH_BYTES,
                return_index=True,
            )
            for start, stop in itertools.pairwise([*chunk_starts.tolist(), len(batch)]):
                entries = batch[start:stop]
                decompressed = map(decompressor.decompress, read_frames(entries))
                id_arrays = [
                    np.frombuffer(ids, f"<u{id_bytes}") for ids in decompressed
                ]
                token_counts = [len(array) for array in id_arrays]
                if as_bytes:
                    ids = [array.astype("<u4").tobytes() for array in id_arrays]
                else:
                    ids = RaggedArray(
                        np.concatenate(id_arrays).astype(np.int32),
                        lengths_to_offsets(token_counts),
                    ).to_arrow()
                yield entries["doc_id"], entries["start"], token_counts, entries[
                    "length"
                ], ids

    index_df, buffer_bytes = (
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index"),
        1 << 20,
    )
    if doc_ids is not None:
        index_df, buffer_bytes = (
            index_df.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"),
            4096,
        )
    partitioned_df = index_df.repartitionById(max(manifest["shards"], 1), "shard")
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, stored_bytes BIGINT, ids "
    return map_batches(
        partitioned_df.sortWithinPartitions("shard", "offset"),
        decode_partition,
        schema + ("BINARY" if as_bytes else "ARRAY<INT>"),
    )


def _train_dictionary(
    texts: DataFrame,
    vocabulary: Broadcast,
    dictionary_bytes: int,
    max_samples: int,
    level: int,
) -> bytes:
    def extract_samples(batch: pa.RecordBatch) -> Columns:
        id_bytes, excerpts = vocabulary.value.id_bytes, []
        for row_hash, ids in zip(
            batch["lot"].to_pylist(),
            vocabulary.value.serialize(batch["text"]),
            strict=True,
        ):
            start = (
                row_hash
                // sample_modulus
                % (max(len(ids) - _SAMPLE_BYTES, 0) // id_bytes + 1)
                * id_bytes
            )
            excerpts.append(ids[start : start + _SAMPLE_BYTES])
        return batch["lot"], excerpts

    # Downsample first, so that each task does not tokenize its own top `max_samples` texts ahead of the global limit.
    sample_modulus = max(texts.count() // max_samples, 1)
    sampled_df = texts.withColumn("lot", xxhash64("doc_id", "text")).filter(
        f"pmod(lot, {sample_modulus}) = 0"
    )
    encoded_df = map_texts(sampled_df, extract_samples, "lot BIGINT, ids BINARY")
    with lean_execution(texts.sparkSession):
        samples = [
            bytes(row.ids)
            for row in encoded_df.orderBy("lot").limit(max_samples).collect()
        ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError as error:
        _log.warning(
            "%d documents are too little to train on (%s); their ids are the dictionary",
            len(samples),
            error,
        )
        return b"".join(samples)[-dictionary_bytes:]


def _build_header(id_bytes: int, dictionary: bytes) -> bytes:
    return MAGIC + bytes([id_bytes]) + hashlib.sha256(dictionary).digest()


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:05d}.bin"
