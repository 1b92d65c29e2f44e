"""Groups near-duplicate documents with tensored MinHash tables and exact checks.

A document's distinct word shingles give a few small groups of minhashes. Table keys combine
two groups each, so `n` groups serve `n * (n - 1) / 2` tables: two documents meet in a table
as soon as any two of their groups agree. Documents that meet, directly or through others,
form a family; inside each family all pairs are decided on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.words import lower_words
from strongroom.plans.graph import connected_components
from strongroom.plans.stored import stored

#: Groups of minhashes, and minhashes in each. Of pairs with similarity 0.85, fewer than
#: one in 20,000 agree in less than two groups.
GROUPS = 14
GROUP_SIZE = 3
#: Shingles compared in one task; larger families are split into blocks.
BLOCK_SHINGLES = 4_000_000
#: Words remembered by a task.
CACHED_WORDS = 500_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_KEYS = np.random.default_rng(1).integers(0, 1 << 63, (2, GROUPS * GROUP_SIZE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _A
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct `size`-word shingles.

    A text of fewer words is one shingle; one without words has none.
    """
    words = lower_words(text)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - size + 1
    mixed = each[:n]
    for k in range(1, size):
        mixed = _mix(mixed * _B + each[k:k + n])
    return np.unique(mixed)


def _group_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of `GROUPS` hashes for each non-empty set."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    rows = np.zeros((len(sets), GROUPS), np.uint64)
    for k in range(GROUPS * GROUP_SIZE):
        least = np.minimum.reduceat((every ^ _KEYS[0, k]) * _KEYS[1, k], starts)
        rows[:, k // GROUP_SIZE] = _mix(rows[:, k // GROUP_SIZE] * _B + least)
    return rows


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """`(doc, n_shingles, set_print, groups)`; equal sets have equal prints."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            rows, held = [], []

            def flush():
                if held:
                    for at, row in zip((i for i, _ in held), _group_hashes([s for _, s in held])):
                        rows[at][3] = row.tobytes()
                    held.clear()

            waiting = 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = shingle_set(text.as_py(), size, hashes)
                rows.append([doc, len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), None])
                if len(own):
                    held.append((len(rows) - 1, own))
                    waiting += len(own)
                if waiting > 30_000:  # stays in the processor's cache
                    flush()
                    waiting = 0
            flush()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                                 ["doc", "n_shingles", "set_print", "groups"])

    return docs.mapInArrow(sketch, "doc long, n_shingles long, set_print binary, groups binary")


def _stars(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key with its smallest document, and distinct links from the others to it."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    firsts = np.flatnonzero(new)
    hub = docs[firsts][np.cumsum(new) - 1]
    links = np.unique(np.stack((docs, hub), 1)[docs != hub], axis=0)
    return keys[firsts], docs[firsts], links[:, 0], links[:, 1]


def _meetings(sketches: DataFrame) -> DataFrame:
    """`(src, dst)` links that join all documents of each table key to its smallest one.

    A batch of documents links its own first and sends each key once, so a key shared by
    very many documents reaches its bucket once per batch.
    """
    buckets = 2 * int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = list(combinations(range(GROUPS), 2))
    schema = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()), ("src", pa.list_(pa.int64())), ("dst", pa.list_(pa.int64()))])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, GROUPS)
            keys = np.concatenate([_mix(_mix(groups[:, i] + np.uint64(k)) * _B + groups[:, j]) for k, (i, j) in enumerate(pairs)])
            keys, docs, src, dst = _stars(keys, np.tile(batch.column(0).to_numpy(), len(pairs)))
            bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            values, at = np.unique(bucket[order], return_index=True)
            rows = [{"bucket": int(b), "keys": keys[order[x:y]].tobytes(), "docs": docs[order[x:y]].tobytes()}
                    for b, x, y in zip(values, at, np.r_[at[1:], len(order)])]
            yield pa.RecordBatch.from_pylist([*rows, {"bucket": -1, "src": src, "dst": dst}], schema)

    def meet(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        _, _, src, dst = _stars(keys, np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64))
        return pa.table({"src": src, "dst": dst})

    sent = stored(sketches.select("doc", "groups").mapInArrow(send, "bucket int, keys binary, docs binary, src array<long>, dst array<long>"), "minhash-tables")
    near = sent.where("bucket < 0").select(F.explode(F.arrays_zip("src", "dst")).alias("link")).select("link.src", "link.dst")
    far = sent.where("bucket >= 0").select("bucket", "keys", "docs").groupBy("bucket").applyInArrow(meet, "src long, dst long")
    return near.unionByName(far)


def link_sets(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Each document with the smallest of its component, by exact similarity of the sets.

    Near sets share one of their rarest shingles: of a set, so many that fewer than
    `percent` % are left without the last. Only these are indexed. A document that has
    joined a component leaves the index, so a large group of copies is gone through once.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, number, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    number, counts = rank[number], np.sort(counts)  # from here on rare shingles have small numbers

    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((number, owner))
    number = number[order]
    nth = np.arange(len(number)) - np.repeat(ends - sizes, sizes)
    rare = nth <= np.repeat(sizes - -(-percent * sizes // 100), sizes)
    indexed = np.flatnonzero(rare & (counts[number] > 1))
    by_shingle = indexed[np.argsort(number[indexed], kind="stable")]
    posted = owner[by_shingle]
    first = np.searchsorted(number[by_shingle], np.arange(len(counts)))
    last = np.r_[first[1:], len(posted)]
    own_index = np.searchsorted(indexed, np.r_[0, ends])

    links, waiting, mine = [], np.ones(len(sets), bool), np.zeros(len(counts), bool)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root] = False
        queue, component = [root], []
        while queue:
            x = queue.pop()
            component.append(int(docs[x]))
            found = []
            for shingle in number[indexed[own_index[x]:own_index[x + 1]]].tolist():
                a, b = first[shingle], last[shingle]
                left = posted[a:b][waiting[posted[a:b]]]
                posted[a:a + len(left)], last[shingle] = left, a + len(left)
                found.append(left)
            near = np.unique(np.concatenate(found)) if found else posted[:0]
            near = near[100 * np.minimum(sizes[near], sizes[x]) >= percent * np.maximum(sizes[near], sizes[x])]
            if not len(near):
                continue
            own = number[ends[x] - sizes[x]:ends[x]]
            mine[own] = True
            size = sizes[near]
            before = np.cumsum(size) - size
            shared = np.add.reduceat(mine[number[np.repeat(ends[near] - size - before, size) + np.arange(size.sum())]], before, dtype=np.int64)
            mine[own] = False
            near = near[100 * shared >= percent * (sizes[x] + size - shared)]
            waiting[near] = False
            queue.extend(near.tolist())
        smallest = min(component)
        links += [(doc, smallest) for doc in component]
    return links


def _confirmed(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """`(src, dst)` links that connect the members of a family that are truly near.

    A family beyond `BLOCK_SHINGLES` is dealt into blocks, and each pair of blocks is
    compared in a task of its own.
    """
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") * 2 / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    members = (families.join(blocks, "family").select("doc", "family", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .groupBy("doc").agg(F.collect_list(F.struct("family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))).alias("tasks")))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [shingle_set(t.as_py(), size, hashes).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], ["doc", "tasks", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        found = link_sets(table["doc"].to_numpy(), [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], percent)
        return pa.table({"src": [a for a, _ in found], "dst": [b for _, b in found]}, pa.schema([("src", pa.int64()), ("dst", pa.int64())]))

    kind = "array<struct<family:bigint,a:int,b:int>>"
    # Always a shuffle join: the members grow with the documents, so they are never broadcast.
    return (docs.join(members.hint("merge"), "doc").select("doc", "text", "tasks").mapInArrow(sets, f"doc long, tasks {kind}, shingles binary")
            .select("doc", "shingles", F.explode("tasks").alias("task")).select("doc", "shingles", "task.*")
            .groupBy("family", "a", "b").applyInArrow(link, "src long, dst long").where("src <> dst"))


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate component of every document.

    Words are split at ASCII space with A-Z lower-cased; a document is its set of distinct
    `shingle_words`-word shingles (all words as one shingle if there are fewer). Two
    documents are linked if their sets' Jaccard similarity is `percent` % or more.
    Returns the id, `n_shingles`, `component_id` (the smallest id reachable through
    links, or the own one) and `kept` (whether this is that document).

    NULL texts and texts without words have no shingles and no links. Ids are integers;
    a row without one is left alone: its `component_id` is NULL and it is kept. Rows that
    share an id are one document. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, shingle_words), "minhash-sketches")
    known = sketches.where("doc is not null and n_shingles > 0")
    # Documents with equal sets are represented by their smallest id from here on.
    classes = stored(known.groupBy("set_print").agg(F.min(F.struct("doc", "n_shingles", "groups")).alias("first"))
                     .select("set_print", "first.*"), "minhash-classes")
    families = (connected_components(_meetings(classes)).withColumnsRenamed({"node": "doc", "component": "family"})
                .join(classes.select("doc", "n_shingles"), "doc"))
    components = connected_components(_confirmed(docs, stored(families, "minhash-families"), shingle_words, percent))
    representative = (classes.select("set_print", F.col("doc").alias("node")).join(components, "node", "left")
                      .select("set_print", F.coalesce("component", "node").alias("component_id")))
    return (sketches.join(representative, "set_print", "left")
            .select(F.col("doc").alias(id_col), "n_shingles",
                    F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"))
            .select("*", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)).alias("kept")))
