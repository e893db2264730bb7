"""Store token ids as fixed-size chunks, split into separately compressed bit or byte planes.

High bits of token ids vary much less than low bits, so each plane gets its own zstandard frame. A
token folder contains two Parquet tables, which lets Spark commit them on any storage backend:

``chunks``
    ``shard``, ``offset`` of the first id in the shard, ``n_ids``, ``crc32`` of the ids as
    little-endian 32-bit integers, ``plane_bits``, ``planes`` (least significant first), and the
    ``doc_ids``, ``doc_starts`` and ``doc_ends`` (shard offsets) of documents overlapping the chunk.
``index``
    One metadata row per chunk: ``shard``, ``offset``, ``start`` (global token offset), ``n_ids``,
    ``first_doc_id``, ``last_doc_id`` and ``stored_bytes``. This table is written last.
"""

import math
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brickyard.llm.arrays import split_text_batches
from brickyard.llm.corpus import (
    LOW_FOOTPRINT_WRITE_CONF,
    select_keyed_texts,
    count_text_bytes,
    compute_partition_offsets,
)
from brickyard.llm.tokenizing import Encoder, encodes_word_by_word
from brickyard.session import session_settings

_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int32(),
        "crc32": pa.int64(),
        "plane_bits": pa.int32(),
        "planes": pa.list_(pa.binary()),
        "stored_bytes": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int64()),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)
# Planes are already compressed. Small row groups keep reader memory low and seeks cheap.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    chunk_size: int = 1 << 16,
    plane_bits: int = 8,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text, append ``eos_token_id``, and write the token ids to a new ``folder``.

    Each task writes one shard: a range of documents with up to about ``shard_bytes`` of text. Every
    chunk except the shard's last holds ``chunk_size`` ids, stored as byte planes, or as bit planes
    if ``plane_bits`` is 1. A null or empty text produces only the EOS token. Rows are not
    deduplicated, so duplicates are repeated in the training data. Output is sorted by ``doc_id``
    (nulls last), then by text hash.
    """
    if plane_bits not in (1, 8) or chunk_size < 1:
        raise ValueError("Planes have 1 or 8 bits, and chunks at least one id")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_args = spark.sparkContext.broadcast(
        (tokenizer_json, encodes_word_by_word(tokenizer_json))
    )

    def encode_shard(batches):
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk, ids in _split_into_chunks(
            batches, Encoder(*encoder_args.value), eos_token_id, chunk_size
        ):
            planes = split_planes(ids, plane_bits)
            chunk |= {
                "n_ids": len(ids),
                "crc32": zlib.crc32(ids),
                "plane_bits": plane_bits,
            }
            chunk |= {"planes": planes, "stored_bytes": sum(map(len, planes))}
            yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)
        pa.default_memory_pool().release_unused()

    num_shards = max(
        math.ceil(count_text_bytes(docs) / shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = (asc_nulls_last("doc_id"), "text_hash")
    encoded = (
        select_keyed_texts(docs)
        .select("document.*", "text")
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("shard"), "doc_id", "text")
        .mapInArrow(encode_shard, from_arrow_schema(_CHUNK_SCHEMA))
    )
    with session_settings(spark, LOW_FOOTPRINT_WRITE_CONF):
        encoded.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/chunks")
    chunks = _read_chunks(spark, folder)
    chunks.join(
        compute_partition_offsets(chunks, "shard", col("n_ids")), "shard"
    ).selectExpr(
        "shard",
        "offset",
        "before + offset AS start",
        "n_ids",
        "array_min(doc_ids) AS first_doc_id",
        "array_max(doc_ids) AS last_doc_id",
        "stored_bytes",
    ).write.parquet(
        f"{folder}/index"
    )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. The read fails if a chunk is corrupt.
    """
    shard_starts = read_token_index(spark, folder).where("offset = 0")
    shard_starts = broadcast(shard_starts.selectExpr("shard", "start AS shard_start"))
    chunks = _read_chunks(spark, folder).join(shard_starts, "shard")
    complete_docs, fragments = (
        chunks.mapInArrow(
            partial(_iter_fragments, whole=whole), from_arrow_schema(_FRAGMENT_SCHEMA)
        )
        for whole in (True, False)
    )
    fragment_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    merged_ids = array_join(fragment_ids.cast("array<string>"), "").cast("binary")
    reassembled_docs = fragments.groupBy("doc_id", "start", "n_tokens").agg(
        merged_ids.alias("ids")
    )
    return complete_docs.drop("offset").unionByName(reassembled_docs)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Use the index to read the token ids in ``[start, stop)``, such as one training sequence."""
    overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
    entries = sorted(read_token_index(spark, folder).where(overlaps).collect())
    if not entries:
        return np.empty(0, "<u4")
    first, last = entries[0], entries[-1]
    chunks = _read_chunks(spark, folder).where(
        col("shard").between(first.shard, last.shard)
        & ((col("shard") > first.shard) | (col("offset") >= first.offset))
        & ((col("shard") < last.shard) | (col("offset") <= last.offset))
    )
    ids = np.concatenate([_decode_chunk(chunk) for chunk in sorted(chunks.collect())])
    return ids[max(start - first.start, 0) : stop - first.start]


def split_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split ``ids`` into compressed bit or byte planes, from the lowest to the highest in use."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for shift in range(0, int(ids.max()).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        planes.append(compress(np.packbits(plane & 1) if plane_bits == 1 else plane))
    return planes


def merge_planes(planes: list[bytes], plane_bits: int, count: int) -> np.ndarray:
    ids = np.zeros(count, "<u4")
    for plane_idx, frame in enumerate(planes):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        plane = np.unpackbits(plane, count=count) if plane_bits == 1 else plane
        ids |= plane.astype("<u4") << plane_idx * plane_bits
    return ids


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
        f"{folder}/chunks"
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    eos_token_id: int,
    chunk_size: int,
) -> Iterator[tuple[dict, np.ndarray]]:
    """Tokenize a shard and yield each chunk's metadata (location and documents) and token ids."""
    shard, offset, ids = None, 0, np.empty(0, "<u4")
    doc_ids, bounds = [], np.zeros(1, np.int64)

    def pop_chunk() -> tuple[dict, np.ndarray]:
        nonlocal offset, ids, doc_ids, bounds
        chunk_tokens, ids = ids[:chunk_size], ids[chunk_size:]
        end = offset + len(chunk_tokens)
        num_started, num_finished = (
            np.searchsorted(bounds, end),
            np.searchsorted(bounds, end, "right") - 1,
        )
        chunk = {"shard": shard, "offset": offset, "doc_ids": doc_ids[:num_started]}
        chunk |= {
            "doc_starts": bounds[:num_started],
            "doc_ends": bounds[1 : num_started + 1],
        }
        offset, doc_ids, bounds = end, doc_ids[num_finished:], bounds[num_finished:]
        return chunk, chunk_tokens

    for batch in split_text_batches(batches, 2 << 20):
        encoded, ends = encoder.encode(batch["text"])
        shard = batch["shard"][0].as_py()
        ids = np.concatenate((ids, np.insert(encoded, ends, eos_token_id)), dtype="<u4")
        doc_ids += batch["doc_id"].to_pylist()
        bounds = np.concatenate(
            (bounds, bounds[-1] + ends + np.arange(1, len(ends) + 1))
        )
        while len(ids) >= chunk_size:
            yield pop_chunk()
    if len(ids):
        yield pop_chunk()


def _decode_chunk(chunk) -> np.ndarray:
    ids = merge_planes(chunk["planes"], chunk["plane_bits"], chunk["n_ids"])
    if zlib.crc32(ids) != chunk["crc32"]:
        raise ValueError(
            f"The chunk at id {chunk['offset']} of shard {chunk['shard']} is damaged"
        )
    return ids


def _iter_fragments(
    batches: Iterable[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield single-chunk documents if ``whole``, otherwise fragments of multi-chunk documents."""
    for batch in batches:
        for row_idx in range(len(batch)):
            (chunk,) = batch.slice(row_idx, 1).to_pylist()
            ids = _decode_chunk(chunk)
            offset = chunk["offset"]
            records = []
            doc_spans = zip(
                chunk["doc_ids"], chunk["doc_starts"], chunk["doc_ends"], strict=True
            )
            for doc_id, start, end in doc_spans:
                fragment = ids[max(start - offset, 0) : end - offset]
                if (len(fragment) == end - start) == whole:
                    global_start = chunk["shard_start"] + start
                    values = (
                        doc_id,
                        global_start,
                        end - start,
                        offset,
                        fragment.tobytes(),
                    )
                    records.append(
                        dict(zip(_FRAGMENT_SCHEMA.names, values, strict=True))
                    )
            yield pa.RecordBatch.from_pylist(records, _FRAGMENT_SCHEMA)
