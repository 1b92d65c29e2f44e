"""Drops lines that many documents share, such as menus and footers.

Documents never meet by line. A line is known by a hash, and the hashes of all distinct lines
are dealt out to shards. A shard keeps them in a minimal perfect hash: bit arrays that give
each of its n hashes a place of its own from 0 to n - 1. Two compact arrays hold a fingerprint
and the number of documents at these places. Documents are dealt out to parts. A part asks each
shard once about all its lines' hashes, packed in one row, and gets back those to drop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.plans.stored import stored

#: Bytes of text a part or a shard stands for; they bound a task's memory, not the results.
PART_BYTES = 16 << 20
SHARD_BYTES = 64 << 20
#: Hashes that a task gathers before it sends them on.
SEND_HASHES = 1 << 20
#: Bits in a perfect hash's first array for each hash; more make it larger and quicker.
BITS_PER_HASH = 2

_MIX = np.uint64(0x9E3779B97F4A7C15)


def line_keys(text: str | None) -> list[bytes]:
    """Each line without ASCII white space at its ends, A-Z lower-cased; a NULL text is one empty line."""
    return [line.strip() for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]


def hash_lines(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes for every key: one to choose the shard, one to know the line by."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").astype(np.uint64).reshape(-1, 2)


def _spread(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below `size` for every hash, another one on each level."""
    mixed = (hashes ^ np.uint64(level * 0x51ED2701)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    return (mixed >> np.uint64(32)) % np.uint64(size)


def build_perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, one a level, that give each of the distinct `hashes` a place of its own.

    A hash settles on the first level where no other one falls on its bit.
    """
    levels: list[np.ndarray] = []
    while len(hashes):
        size = BITS_PER_HASH * len(hashes) + 64
        at = _spread(hashes, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        hashes = hashes[~alone[at]]
    return levels


def places(levels: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The place of each hash, from 0 to their number - 1; -1 for some that were not built in."""
    found, start, left = np.full(len(hashes), -1, np.int64), 0, np.arange(len(hashes))
    for level, bits in enumerate(levels):
        at = _spread(hashes[left], level, len(bits))
        hit = bits[at]
        found[left[hit]] = start + np.cumsum(bits)[at[hit]] - 1
        start, left = start + int(bits.sum()), left[~hit]
    return found


def _merged(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and the sums of their counts."""
    distinct, back = np.unique(hashes, return_inverse=True)
    sums = np.zeros(len(distinct), np.uint64)
    np.add.at(sums, back, counts)
    return distinct, sums


def _send(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every part and shard, the hashes of the part's lines and in how many documents each is."""

    def pack(held: dict[int, list[np.ndarray]]) -> pa.RecordBatch:
        rows = []
        for part, lines in held.items():
            both = np.concatenate(lines)
            shard = (both[:, 0] % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            numbers, starts = np.unique(shard[order], return_index=True)
            for number, group in zip(numbers.tolist(), np.split(both[order, 1], starts[1:])):
                hashes, counts = _merged(group, np.ones(len(group), np.uint64))
                rows.append((number, part, hashes.tobytes(), counts.astype(np.uint32).tobytes()))
        shard, part, hashes, counts = zip(*rows)
        return pa.record_batch([pa.array(shard, pa.int64()), pa.array(part, pa.int64()), pa.array(hashes, pa.binary()), pa.array(counts, pa.binary())],
                               names=["shard", "part", "hashes", "counts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = {}, 0
        for batch in batches:
            for part, text in zip(batch["part"].to_pylist(), batch["text"]):
                keys = set(line_keys(text.as_py())) - {b""}
                if keys:
                    held.setdefault(part, []).append(hash_lines(list(keys)))
                    n += len(keys)
                if n >= SEND_HASHES:
                    yield pack(held)
                    held, n = {}, 0
        if held:
            yield pack(held)

    return send


def _index_shard(group: pa.Table) -> pa.Table:
    """A shard's perfect hash with its fingerprints and counts."""
    hashes = np.frombuffer(b"".join(group["hashes"].to_pylist()), np.uint64)
    hashes, sums = _merged(hashes, np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint32).astype(np.uint64))
    levels = build_perfect_hash(hashes)
    at = places(levels, hashes)
    fingerprints, counts = np.empty(len(hashes), np.uint32), np.empty(len(hashes), np.min_scalar_type(int(sums.max())))
    fingerprints[at], counts[at] = hashes.astype(np.uint32), sums
    return pa.table({"shard": group["shard"][:1], "sizes": pa.array([[len(bits) for bits in levels]], pa.list_(pa.int64())),
                     "bits": pa.array([[np.packbits(bits).tobytes() for bits in levels]], pa.list_(pa.binary())),
                     "fingerprints": [fingerprints.tobytes()], "counts": [counts.tobytes()]})


def _look_up(min_docs: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Answer every part that asks a shard: which of its hashes are in `min_docs` documents or more."""

    def look_up(questions: pa.Table, index: pa.Table) -> pa.Table:
        parts, common = [], []
        if len(index):
            shard = index.to_pylist()[0]
            levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for bits, size in zip(shard["bits"], shard["sizes"])]
            fingerprints = np.frombuffer(shard["fingerprints"], np.uint32)
            counts = np.frombuffer(shard["counts"], f"u{len(shard['counts']) // len(fingerprints)}")
            asked = [np.frombuffer(h, np.uint64) for h in questions["hashes"].to_pylist()]
            hashes, part = np.concatenate(asked), np.repeat(questions["part"].to_numpy(), list(map(len, asked)))
            at = places(levels, hashes)
            drop = (at >= 0) & (fingerprints[at] == hashes.astype(np.uint32)) & (counts[at] >= min_docs)
            hashes, part = hashes[drop], part[drop]
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            common = [h.tobytes() for h in np.split(hashes[order], starts[1:])] if len(parts) else []
        return pa.table({"part": pa.array(parts, pa.int64()), "hashes": pa.array(common, pa.binary())})

    return look_up


def _drop(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """A part's documents without the lines to drop."""
    common = set(np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64).tolist())
    n_lines, n_dropped, kept, digests = [], [], [], []
    for text in docs["text"]:
        text = text.as_py()
        keys = line_keys(text)
        hashes = hash_lines(keys)[:, 1].tolist() if common else [None] * len(keys)
        stay = [not key or h not in common for key, h in zip(keys, hashes)]
        rest = "\n".join([line for line, keep in zip((text or "").split("\n"), stay) if keep])
        n_lines.append(len(keys))
        n_dropped.append(len(keys) - sum(stay))
        kept.append(rest)
        digests.append(hashlib.sha256(rest.encode("utf-8", "surrogatepass")).hexdigest())
    return pa.table([docs["id"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
                    names=["id", "n_lines", "n_dropped", "kept_text", "kept_sha256"])


def _dealt(docs: DataFrame, id_col: str, text_col: str, n_bytes: int) -> DataFrame:
    """Ids and texts with the part each document belongs to."""
    parts = -(-n_bytes // PART_BYTES) or 1
    return docs.select(F.pmod(F.xxhash64(id_col, F.substring(text_col, 1, 64)), F.lit(parts)).alias("part"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def _text_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def _messages(dealt: DataFrame, shards: int) -> DataFrame:
    return dealt.select("part", "text").mapInArrow(_send(shards), "shard long, part long, hashes binary, counts binary")


def index_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """In how many documents each distinct line is, one row a shard.

    Every row also has `shards`, their number, which decides a line's shard. A line counts once a document, however often it is repeated there. Empty lines,
    lines of white space only and NULL texts are not indexed.
    """
    n_bytes = _text_bytes(docs, text_col)
    shards = -(-n_bytes // SHARD_BYTES) or 1
    index = _messages(_dealt(docs, id_col, text_col, n_bytes), shards).groupBy("shard").applyInArrow(
        _index_shard, "shard long, sizes array<long>, bits array<binary>, fingerprints binary, counts binary")
    return index.withColumn("shards", F.lit(shards).cast("long"))


def drop_common_lines(docs: DataFrame, index: DataFrame | None = None, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      with_text: bool = True) -> DataFrame:
    """Every document without the lines that `min_docs` documents or more have.

    Lines are compared without white space at their ends and with A-Z lower-cased. All lines
    equal to a common one go; the others stay as they are, joined by newlines. `index` comes from
    `index_lines`, by default of these documents. Of an older index's unknown lines, one in four
    billion may be taken for a known one.

    Returns the id, `n_lines` (before), `n_dropped`, `kept_text` (if `with_text`) and
    `kept_sha256`. A NULL or empty text is one empty line, which stays. Rows with the same id are
    judged one by one, each as a document; repeated rows count as often as they are there.
    Without rows the result is empty. Other columns are ignored.
    """
    n_bytes = _text_bytes(docs, text_col)
    index = stored(index_lines(docs, id_col, text_col), "line-index") if index is None else index
    shards = (index.agg(F.max("shards")).first()[0]) or 1
    dealt = _dealt(docs, id_col, text_col, n_bytes)
    questions = _messages(dealt, shards).drop("counts").groupBy("shard")
    answers = stored(questions.cogroup(index.drop("shards").groupBy("shard")).applyInArrow(_look_up(min_docs), "part long, hashes binary"), "common-lines")
    id_type = docs.schema[id_col].dataType.simpleString()
    judged = dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _drop, f"id {id_type}, n_lines long, n_dropped long, kept_text string, kept_sha256 string")
    return judged.withColumnRenamed("id", id_col).select(id_col, "n_lines", "n_dropped", *["kept_text"] * with_text, "kept_sha256")
