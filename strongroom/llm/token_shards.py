"""Stores token sequences in training order, in shards that are read by position."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.tokens import DOCUMENT_END, document_ids
from strongroom.plans.stored import stored

#: Ids of a stored record; the last is always `DOCUMENT_END`.
RECORD_IDS = 1024
SHARD_RECORDS = 32_768
ROUNDS = 4


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of `range(size)`, computed for any of its numbers alone.

    A Feistel network permutes the next power of four; numbers that land outside the
    range go through it again until they are inside.
    """
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64) | np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * k
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        return (left << np.uint64(half)) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(size)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _sequences(docs: DataFrame, ranks_file: str, record_ids: int) -> DataFrame:
    """Each partition's token stream, cut into records: `(part, place, n_ids, doc_ids, ids)`."""
    body = record_ids - 1

    # Ids are stored as two bytes.
    def narrow(ids: np.ndarray) -> np.ndarray:
        if ids.max(initial=0) > np.iinfo(np.uint16).max:
            raise ValueError("the vocabulary has ids beyond 65,535, which a record cannot hold")
        return ids.astype("<u2")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        held, held_docs = np.empty(0, "<u2"), []

        def out(streams: list[np.ndarray], ends: list[tuple[int, int]], last: bool):
            nonlocal place, held, held_docs
            stream = np.concatenate(streams)
            n = -(-len(stream) // body) if last else len(stream) // body
            bounds = np.array([e for _, e in ends], dtype=np.int64)
            rows = []
            for i in range(n):
                a, b = i * body, min((i + 1) * body, len(stream))
                # The documents whose ids lie in [a, b): from the first that ends after a to the first that reaches b.
                first, final = np.searchsorted(bounds, a, "right"), np.searchsorted(bounds, b, "left")
                ids = stream[a:b] if b - a == body else np.append(stream[a:b], np.full(body - b + a, DOCUMENT_END, "<u2"))
                rows.append((part, place + i, b - a, [ends[k][0] for k in range(first, min(final + 1, len(ends)))], ids.tobytes()))
            place += n
            left = n * body
            held = stream[left:].copy()
            held_docs = [(d, e - left) for d, e in ends if e > left]
            return rows

        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "place", "n_ids", "doc_ids", "ids"])
        for batch in batches:
            streams, ends = [held], list(held_docs)
            at = len(held)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = narrow(document_ids(text.as_py(), ranks_file))
                at += len(ids)
                streams.append(ids)
                ends.append((doc_id, at))
            if rows := out(streams, ends, False):
                yield table(rows)
        if len(held) and (rows := out([held], held_docs, True)):
            yield table(rows)

    return docs.mapInArrow(cut, "part int, place long, n_ids int, doc_ids array<long>, ids binary")


def write_token_shards(docs: DataFrame, location: str, ranks_file: str, key: int = 0, record_ids: int = RECORD_IDS,
                       shard_records: int = SHARD_RECORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, shuffle their sequences by a keyed permutation and store them.

    `location` (which must not exist) gets one binary file per shard. A record is
    `record_ids` little-endian unsigned 16-bit ids and always closes with id 0, so record
    `i` of a shard starts at byte `2 * record_ids * i`, and training can stop and resume at
    any slot. Returns the index: `slot`, `shard`, `byte_offset`, `n_ids` (without padding
    and the closing id), `doc_ids` (integer ids of the documents inside) and `ids_crc32`.

    NULL and empty texts give their closing id only; repeated rows are stored as often as
    they occur; other columns are ignored. An empty table gives no shard.

    Texts are tokenised twice, for the index and for the shards, so that ids are never kept
    in between. `docs` must give the same rows in the same partitions both times, as stored
    tables do. Raises if the vocabulary has ids beyond 65,535.
    """
    docs = docs.select(F.col(id_col).cast("long"), text_col)
    records = _sequences(docs, ranks_file, record_ids)
    sequences = stored(records.select("part", "place", "n_ids", "doc_ids", F.crc32("ids").alias("ids_crc32")), "token-index")
    # One row per input partition, numbered in order.
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = sequences.count()
    starts = parts.select("part", before.alias("before"))

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.join(F.broadcast(starts), "part").withColumn("slot", slot(F.col("before") + F.col("place")))
                .withColumn("shard", F.floor(F.col("slot") / shard_records).cast("int")))

    if total:
        (placed(records.select("part", "place", "ids")).select("shard", "slot", "ids").repartitionById(-(-total // shard_records), F.col("shard"))
         .sortWithinPartitions("slot").select(F.col("ids").cast("string").alias("value"))
         .write.option("lineSep", "\0\0").text(location))
    return placed(sequences).select("slot", "shard", (F.col("slot") % shard_records * record_ids * 2).alias("byte_offset"),
                                    "n_ids", "doc_ids", "ids_crc32")


def read_records(shard_file: str, first: int = 0, count: int | None = None, record_ids: int = RECORD_IDS) -> np.ndarray:
    """Records of one shard file as rows of ids, without reading the rest of the file."""
    records = np.memmap(shard_file, "<u2", mode="r").reshape(-1, record_ids)
    return records[first:None if count is None else first + count]
