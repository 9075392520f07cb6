"""Store a corpus as a single stream of token ids in patched frame-of-reference segments.

A token folder contains two tables. ``segments`` holds the binary segments (see
:mod:`basketry.llm.pfor`) with the ids and lengths of their documents, and ``parts`` holds each
partition's start offset in the stream. Parquet is only a container format that lets Spark commit
every file exactly once on any file system. ``parts`` is written last, so incomplete output is never
read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import pfor
from basketry.llm.arrays import (
    lengths_to_bounds,
    iter_chunk_slices,
    to_binary,
    to_lists,
)
from basketry.llm.corpus import doc_id, valid_utf8_text
from basketry.llm.tokenizing import Encoder

IDS_PER_SEGMENT = 1 << 19
SEGMENT_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "segment binary"
)
# Segments are already compressed, and so large that the writer must check page size on every row.
WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, percentile: float = pfor.PERCENTILE
) -> None:
    """Tokenize each full text, append the end id, and write to a new folder in ``doc_id`` order.

    Null or empty text produces only the end id. Ids sort ascending with nulls last, and ties are
    broken by text hash. Duplicate rows are preserved. Empty input produces an empty stream.
    """

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk, ids, bounds in encoder.encode(batches):
            for row_slice in iter_chunk_slices(
                to_binary(ids, bounds), IDS_PER_SEGMENT * ids.itemsize
            ):
                values = ids[bounds[row_slice.start] : bounds[row_slice.stop]]
                list_bounds = lengths_to_bounds([row_slice.stop - row_slice.start])
                yield pa.record_batch(
                    {
                        "part": chunk["part"][:1],
                        "offset": [offset],
                        "n_tokens": [len(values)],
                        "doc_ids": to_lists(chunk["doc_id"][row_slice], list_bounds),
                        "lengths": to_lists(np.diff(bounds)[row_slice], list_bounds),
                        "segment": [pfor.encode(values, percentile)],
                    }
                )
                offset += len(values)

    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("text_hash")]
    texts = docs.select(doc_id(), valid_utf8_text()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_texts = sorted_texts.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    )
    segments = partitioned_texts.mapInArrow(encode_segments, SEGMENT_SCHEMA)
    segments.write.options(**WRITE_OPTIONS).parquet(f"{folder}/segments")

    written_segments = _read_segments(docs.sparkSession, folder)
    part_sizes = written_segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # The unpartitioned window processes only one row per write task.
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, doc_ids, lengths, segment in _iter_rows(batches):
            bounds = lengths_to_bounds(lengths.values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + bounds[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary(pfor.decode(segment.as_py()), bounds),
                }
            )

    segments = _read_segments_with_starts(spark, folder).select(
        "start", "doc_ids", "lengths", "segment"
    )
    return segments.mapInArrow(
        decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read tokens ``[start:stop]`` via the block index, as ``start`` and ``ids`` per segment."""

    def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_start, segment in _iter_rows(batches):
            offset = max(0, start - segment_start.as_py())
            ids = pfor.decode(segment.as_py(), offset, stop - segment_start.as_py())
            yield pa.record_batch(
                {"start": [segment_start.as_py() + offset], "ids": [ids.tobytes()]}
            )

    overlaps_range = f"start < {stop} AND start + n_tokens > {start}"
    segments = (
        _read_segments_with_starts(spark, folder)
        .filter(overlaps_range)
        .select("start", "segment")
    )
    return segments.mapInArrow(decode_ranges, "start bigint, ids binary")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _read_segments_with_starts(spark: SparkSession, folder: str) -> DataFrame:
    segments = _read_segments(spark, folder).join(
        spark.read.parquet(f"{folder}/parts"), "part"
    )
    return segments.withColumn("start", F.col("part_start") + F.col("offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns)
