"""Removes passages that an earlier document already has, byte for byte.

Every string of `LENGTH` bytes is found through its anchor: the run of `GRAM` bytes in it
with the smallest hash. Equal strings have equal anchors, so only strings whose anchor
occurs elsewhere need comparing. Neighbouring strings with one anchor travel together as a
context. Most contexts that recur do so whole, which their fingerprints show. Only where an
anchor has different contexts are their bytes compared, one copy of each: they are put into
suffix order, and a string that has an earlier document's string as its predecessor, with
`LENGTH` bytes in common, is a later copy.

Documents are dealt into parts by hash, with their texts compressed. A part sends each distinct
anchor and context once, however many of its documents share it, as packed arrays. The number of
parts follows from the size of the texts, so that the messages between them grow no faster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 16
#: Strings of one context at most; all of them contain the anchor.
CONTEXT = LENGTH - GRAM + 1
#: Bytes hashed at a time, to bound a task's memory.
SLAB = 1 << 21
#: Bytes of text for each pair of parts: messages grow with the texts, a part with their square root.
PAIR = 1 << 16
#: Sorts NULL ids behind all others.
NO_ID = np.iinfo(np.int64).max

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Where 8-byte words are taken to cover a whole string.
_WORDS = (*range(0, LENGTH - 8, 8), LENGTH - 8)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _A
    return x ^ (x >> np.uint64(29))


def _eight(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as a number that sorts like them."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = (x[:-step] << np.uint64(8 * step)) | x[step:]
    return x


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


class Part:
    """The texts of one part, end to end, and the contexts in them."""

    def __init__(self, table: pa.Table):
        sizes = table["size"].to_numpy()
        self.bounds = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        self.data = np.frombuffer(b"".join(pa.decompress(x.as_buffer(), n, "zstd", asbytes=True) for x, n in zip(table["text"], sizes.tolist()) if n), np.uint8)
        self.ids = table["doc"].fill_null(NO_ID).to_numpy()
        found = [self._contexts(a, b) for a, b in self._slabs()]
        columns = zip(*found) if found else [np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64)]
        #: Per context: first byte, number of strings, anchor, fingerprint, document.
        self.start, self.strings, self.anchor, self.print, self.doc = (np.concatenate(c) if found else c for c in columns)

    def _slabs(self) -> Iterator[tuple[int, int]]:
        """Byte ranges that overlap by one string less a byte, so that none is missed or doubled."""
        for a in range(int(self.bounds[0]), int(self.bounds[-1]) - LENGTH + 1, SLAB):
            yield a, min(a + SLAB + LENGTH - 1, int(self.bounds[-1]))

    def _contexts(self, a: int, b: int):
        eight = _eight(self.data[a:b])
        grams = _mix(_mix(eight[:-8] * _A) + eight[8:] * _B)
        anchors = _smallest(grams, CONTEXT)
        n = len(anchors)
        text = np.searchsorted(self.bounds, np.arange(a, a + n), "right") if n < 64 else np.repeat(
            np.arange(1, len(self.bounds)), np.diff(np.clip(self.bounds, a, a + n)))
        inside = np.arange(a, a + n) + LENGTH <= self.bounds[text]
        new = np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])]
        start = np.flatnonzero(new)
        strings = np.diff(np.r_[start, n])
        if strings.max() > CONTEXT:  # periodic text has the same anchor again and again
            cuts = -(-strings // CONTEXT)
            nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            start, left = np.repeat(start, cuts) + nth * CONTEXT, np.repeat(strings, cuts) - nth * CONTEXT
            strings = np.minimum(left, CONTEXT)
        keep = inside[start]
        start, strings = start[keep], strings[keep]
        # The first and the last string of a context overlap, so together they fix its bytes.
        fingerprint = strings.astype(np.uint64)
        for end in (start, start + strings - 1):
            for word in _WORDS:
                fingerprint = _mix(fingerprint * _B + eight[end + word])
        return start + a, strings, anchors[start], fingerprint, self.ids[text[start] - 1]

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Contexts in fingerprint order, where each fingerprint begins, and its smallest document."""
        order = np.argsort(self.print)
        prints = self.print[order]
        firsts = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]][:len(prints)])
        return order, firsts, np.minimum.reduceat(self.doc[order], firsts) if len(firsts) else self.doc


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The given stretches of bytes, end to end."""
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(size.sum())]


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted known ones."""
    at = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
    return known[at] == values if len(known) else np.zeros(len(values), bool)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, each text compressed."""
    for batch in batches:
        texts = pa.array([pa.compress(x.as_buffer(), "zstd", asbytes=True) for x in batch["text"]], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _pack(values: np.ndarray) -> bytes:
    """Ids go byte by byte, all first bytes first: their high bytes are alike and compress."""
    return (values.view(np.uint8).reshape(-1, 8).T if values.dtype == np.int64 else values).tobytes()


def _pack_rising(values: np.ndarray) -> bytes:
    """Sorted keys as steps, byte by byte: the steps are small, so their high bytes compress."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _rising(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.uint32)


def _arrays(table: pa.Table, column: str, kind) -> np.ndarray:
    """A packed column's values, message after message."""
    packed = table[column].drop_null().to_pylist()
    if kind is np.int64:
        return np.concatenate([np.empty(0, kind), *(np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for x in packed)])
    return np.frombuffer(b"".join(packed), kind)


def _senders(table: pa.Table, column: str, width: int) -> np.ndarray:
    """The part that each value of a packed column came from."""
    return np.repeat(table["part"].to_numpy(), [len(x) // width for x in table[column].to_pylist()])


def _dealt(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[tuple[int, dict[str, bytes]]]:
    """Each bucket's share of the columns, packed."""
    order = np.argsort(bucket, kind="stable")
    values, at = np.unique(bucket[order], return_index=True)
    for value, a, b in zip(values, at, np.r_[at[1:], len(order)]):
        yield int(value), {k: _pack(v[order[a:b]]) for k, v in columns.items()}


def _table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


def _keys(anchors: np.ndarray) -> np.ndarray:
    """Half as many bytes to tell anchors apart; two with one key only cause a comparison more."""
    return (_mix(anchors) >> np.uint64(32)).astype(np.uint32)


def _message(to: str, *columns: str) -> pa.Schema:
    return pa.schema([*([("bucket", pa.int32())] if to == "bucket" else []), ("part", pa.int32()), *((c, pa.binary()) for c in columns)])


ANCHORS = _message("bucket", "keys")
#: A bit for each key of the message that it answers.
SHARED = _message("bucket", "shared")
CONTEXTS = _message("bucket", "keys", "prints", "docs")
#: Fingerprints of later copies, and of contexts whose bytes are to be compared.
SETTLED = _message("part", "later", "wanted")
WANTED = _message("bucket", "prints", "docs", "strings", "bytes")
COPIES = _message("part", "prints", "masks")
SPARK = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {SPARK[f.type]}" for f in schema)


def _shared(table: pa.Table) -> pa.Table:
    """Which anchors of a bucket occur in several parts, told to each of them."""
    sent = [_rising(x) for x in table["keys"].to_pylist()]
    keys = np.concatenate(sent)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    several = np.empty(len(keys), bool)
    several[order] = np.r_[False, same] | np.r_[same, False]
    answers = np.split(several, np.cumsum([len(x) for x in sent])[:-1])
    return table.select(["bucket", "part"]).append_column("shared", pa.array([np.packbits(x).tobytes() for x in answers], pa.binary()))


def _settle(table: pa.Table) -> pa.Table:
    """Which contexts an earlier document has whole, and which others share their anchor with different ones."""
    parts, keys = _senders(table, "keys", 4), _arrays(table, "keys", np.uint32)
    prints, docs = _arrays(table, "prints", np.uint64), _arrays(table, "docs", np.int64)
    order = np.lexsort((prints, keys))
    parts, keys, prints, docs = parts[order], keys[order], prints[order], docs[order]
    firsts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (prints[1:] != prints[:-1])])
    times = np.diff(np.r_[firsts, len(keys)])
    later = docs > np.repeat(np.minimum.reduceat(docs, firsts), times)
    same = keys[firsts][1:] == keys[firsts][:-1]
    wanted = np.repeat(np.r_[False, same] | np.r_[same, False], times) & ~later
    told = {}
    for name, rows in (("later", later), ("wanted", wanted)):
        for part, packed in _dealt(parts[rows], {name: prints[rows]}):
            told.setdefault(part, {"part": part}).update(packed)
    return _table(list(told.values()), SETTLED)


def later_copies(data: np.ndarray, start: np.ndarray, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """A bit for each string of each context: whether an earlier document has it.

    The strings are put into suffix order, equal ones by document. A string's longest
    earlier match is then with the nearest smaller document before it, and reaches
    `LENGTH` bytes exactly if that document opens the stretch of equal strings. Strings
    whose hash no other shares cannot have a match and are left out of the order.
    """
    first = np.cumsum(strings) - strings
    nth = np.arange(strings.sum()) - np.repeat(first, strings)
    at, doc = np.repeat(start, strings) + nth, np.repeat(docs, strings)
    eight = _eight(data)
    words = [eight[at + w] for w in _WORDS]
    hashes = np.zeros(len(at), np.uint64)
    for w in words:
        hashes = _mix(hashes * _B + w)
    place = np.uint64((1 << len(at).bit_length()) - 1)
    packed = np.sort((hashes & ~place) | np.arange(len(at), dtype=np.uint64))
    alike = (packed[1:] ^ packed[:-1]) <= place
    likely = (packed[np.r_[False, alike] | np.r_[alike, False]] & place).astype(np.int64)
    copied = np.zeros(len(at), bool)
    if len(likely):
        copied[likely] = _has_earlier([w[likely] for w in words], doc[likely])
    return np.bitwise_or.reduceat(copied.astype(np.uint64) << nth.astype(np.uint64), first)


def _has_earlier(words: list[np.ndarray], doc: np.ndarray) -> np.ndarray:
    """Whether the predecessor with a smaller document shares all of a string's words."""
    order = np.lexsort((doc, *reversed(words)))
    shorter = np.zeros(len(order), bool)  # less than LENGTH bytes in common with the predecessor
    shorter[0] = True
    for w in words:
        shorter[1:] |= w[order[1:]] != w[order[:-1]]
    opening = np.maximum.accumulate(np.where(shorter, np.arange(len(order)), 0))
    copied = np.empty(len(order), bool)
    copied[order] = doc[order] > doc[order[opening]]
    return copied


def _judge(table: pa.Table) -> pa.Table:
    """For a bucket's differing contexts, which of their strings are later copies."""
    parts, prints = _senders(table, "prints", 8), _arrays(table, "prints", np.uint64)
    docs, strings = _arrays(table, "docs", np.int64), _arrays(table, "strings", np.uint8).astype(np.int64)
    sizes = [len(x) * (LENGTH - 1) + int(np.frombuffer(x, np.uint8).sum(dtype=np.int64)) for x in table["strings"].to_pylist()]
    data = np.frombuffer(b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(table["bytes"].to_pylist(), sizes)), np.uint8)
    start = np.cumsum(strings + LENGTH - 1) - (strings + LENGTH - 1)
    # Several parts send a context only if their documents have the same id.
    _, chosen, context = np.unique(prints, return_index=True, return_inverse=True)
    mask = later_copies(data, start[chosen], strings[chosen], docs[chosen])[context]
    told = mask > 0
    return _table([{"part": p} | c for p, c in _dealt(parts[told], {"prints": prints[told], "masks": mask[told]})], COPIES)


def _removed(part: Part, copies: pa.Table) -> np.ndarray:
    """Which bytes of the part's texts lie in later copies."""
    order, firsts, least = part.distinct()
    edge = np.zeros(len(part.data) + 1, np.int32)
    if len(order):
        later = np.empty(len(order), bool)
        later[order] = part.doc[order] > np.repeat(least, np.diff(np.r_[firsts, len(order)]))
        later |= _within(part.print, np.sort(_arrays(copies, "later", np.uint64)))
        np.add.at(edge, part.start[later], 1)
        np.add.at(edge, part.start[later] + part.strings[later] + LENGTH - 1, -1)
        prints, masks = _arrays(copies, "prints", np.uint64), _arrays(copies, "masks", np.uint64)
        by_print = np.argsort(prints)
        prints, masks = prints[by_print], masks[by_print]
        partly = np.flatnonzero(~later & _within(part.print, prints))
        mask = masks[np.searchsorted(prints, part.print[partly])] if len(partly) else masks[:0]
        for i in range(CONTEXT):
            hit = part.start[partly[(mask >> np.uint64(i)) & np.uint64(1) == 1]] + i
            np.add.at(edge, hit, 1)
            np.add.at(edge, hit + LENGTH, -1)
    return np.cumsum(edge, out=edge)[:-1] > 0


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Keep a UTF-8 character unless all of its bytes go."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(removed, starts), np.diff(np.r_[starts, len(data)])) if len(starts) else removed


def remove_repeats(docs: DataFrame, with_text: bool = True, id_col: str = "doc_id", text_col: str = "text",
                   carried: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte inside a 50-byte string that also starts in an earlier document.

    Earlier means a smaller integer id; NULL ids come last and rows with equal ids never
    shorten each other. Texts are compared as UTF-8 bytes, as given: what is removed from
    one still counts as the earlier copy of another, and no match spans two documents.

    Returns per row the id, `n_bytes`, `n_removed`, `n_spans` (stretches removed),
    `kept_sha256` (of the remaining bytes) and, with `with_text`, `kept_text`, in which
    characters cut in half are kept whole. The `carried` columns come back as they are. NULL
    and empty texts have no bytes, and texts under 50 bytes stay as they are. Other columns are ignored.
    The texts are read once at the call, for their size.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")).cast("long"))).first()[0] or 0
    parts = max(1, math.ceil(math.sqrt(size / PAIR)))
    # All steps read the same columns, so that the texts are dealt out once.
    along = [F.struct(*carried).alias("carried")] if carried else []
    dealt = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *along)
    dealt = dealt.select(F.pmod(F.xxhash64("doc", "text"), F.lit(parts)).cast("int").alias("part"), "doc", F.octet_length("text").alias("size"),
                         F.col("text").cast("binary").alias("text"), *(["carried"] if carried else []))
    dealt = dealt.mapInArrow(_compressed, dealt.schema)

    bucket = lambda anchors: (anchors >> np.uint64(20)) % np.uint64(parts)
    #: Bucket and key in one number.
    address = lambda anchors: bucket(anchors) << np.uint64(32) | _keys(anchors)

    def send_anchors(table: pa.Table) -> pa.Table:
        sent = np.unique(address(Part(table).anchor))
        buckets, at = np.unique(sent >> np.uint64(32), return_index=True)
        part = table["part"][0].as_py()
        return _table([{"bucket": int(b), "part": part, "keys": _pack_rising(keys)}
                       for b, keys in zip(buckets, np.split(sent.astype(np.uint32), at[1:]))], ANCHORS)

    def send_contexts(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return CONTEXTS.empty_table()
        part = Part(table)
        order, firsts, docs = part.distinct()
        chosen = order[firsts]
        anchors, keys = part.anchor[chosen], _keys(part.anchor[chosen])
        # The anchors as they were sent; each bucket has answered for its own.
        asked = np.unique(address(part.anchor))
        n = np.unique(asked >> np.uint64(32), return_counts=True)[1]
        answers = shared.sort_by("bucket")["shared"].to_pylist()
        elsewhere = [np.unpackbits(np.frombuffer(x, np.uint8), count=k) for x, k in zip(answers, n, strict=True)]
        # Anchors with several contexts here may have a later copy here.
        place = np.searchsorted(asked, address(anchors))
        sent = (np.concatenate([np.empty(0, np.uint8), *elsewhere])[place] > 0) | (np.bincount(place, minlength=len(asked))[place] > 1)
        columns = {"keys": keys[sent], "prints": part.print[chosen][sent], "docs": docs[sent]}
        number = table["part"][0].as_py()
        return _table([{"bucket": b, "part": number} | c for b, c in _dealt(bucket(anchors[sent]), columns)], CONTEXTS)

    def send_wanted(table: pa.Table, settled: pa.Table) -> pa.Table:
        if not table.num_rows or not settled.num_rows:
            return WANTED.empty_table()
        part = Part(table)
        order, firsts, docs = part.distinct()
        chosen = order[firsts]
        wanted = _within(part.print[chosen], np.sort(_arrays(settled, "wanted", np.uint64)))
        chosen, docs = chosen[wanted], docs[wanted]
        number = table["part"][0].as_py()
        rows = []
        for b, c in _dealt(bucket(part.anchor[chosen]), {"at": np.arange(len(chosen), dtype=np.uint64)}):
            at = np.frombuffer(c["at"], np.uint64).astype(np.int64)
            own = chosen[at]
            texts = _gather(part.data, part.start[own], part.strings[own] + LENGTH - 1)
            rows.append({"bucket": b, "part": number, "prints": _pack(part.print[own]), "docs": _pack(docs[at]),
                         "strings": _pack(part.strings[own].astype(np.uint8)), "bytes": pa.compress(texts.tobytes(), "zstd", asbytes=True)})
        return _table(rows, WANTED)

    results = pa.schema([("doc", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                         ("kept_sha256", pa.string()), *([("kept_text", pa.string())] if with_text else [])])

    def finish(table: pa.Table, copies: pa.Table) -> pa.Table:
        part = Part(table)
        removed = _removed(part, copies)
        rows = []
        for doc, a, b in zip(table["doc"].to_pylist(), part.bounds[:-1], part.bounds[1:]):
            own, gone = part.data[a:b], removed[a:b]
            spans = int(gone[:1].sum()) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            row = {"doc": doc, "n_bytes": len(own), "n_removed": int(gone.sum()), "n_spans": spans,
                   "kept_sha256": hashlib.sha256(own[~gone] if spans else own).hexdigest()}
            if with_text:
                row["kept_text"] = own[~_whole_characters(own, gone)].tobytes().decode("utf-8", "replace")
            rows.append(row)
        found = _table(rows, results)
        return found.append_column("carried", table["carried"]) if carried else found

    by_part = dealt.groupBy("part")
    shared = by_part.applyInArrow(send_anchors, _ddl(ANCHORS)).groupBy("bucket").applyInArrow(_shared, _ddl(SHARED))
    contexts = by_part.cogroup(shared.groupBy("part")).applyInArrow(send_contexts, _ddl(CONTEXTS))
    settled = contexts.groupBy("bucket").applyInArrow(_settle, _ddl(SETTLED))
    wanted = by_part.cogroup(settled.select("part", "wanted").dropna().groupBy("part")).applyInArrow(send_wanted, _ddl(WANTED))
    judged = wanted.groupBy("bucket").applyInArrow(_judge, _ddl(COPIES))
    copies = settled.select("part", "later").dropna().unionByName(judged, allowMissingColumns=True)
    returned = _ddl(results) + (f", carried {dealt.schema['carried'].dataType.simpleString()}" if carried else "")
    found = by_part.cogroup(copies.groupBy("part")).applyInArrow(finish, returned).withColumnRenamed("doc", id_col)
    return found.select(*[c for c in found.columns if c != "carried"], *[F.col("carried")[c].alias(c) for c in carried]) if carried else found
