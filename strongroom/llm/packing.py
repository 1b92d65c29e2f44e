"""Packs tokenised documents into training sequences of several context sizes."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strongroom.llm.tokens import document_ids

#: Context sizes, longest first. Each halves the one before.
TIERS = (1024, 512, 256, 128)
#: Tokens of a step group: the sequences of one optimizer step on one device.
STEP_TOKENS = 65_536

PIECE_FIELDS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group")


class Packer:
    """Packs the documents of one partition; holds at most a few unfilled tails at a time.

    A document's full windows of the longest tier become sequences at once. Its tail is
    routed to the shortest tier that holds it. Each tail opens a sequence of its tier;
    the gap is filled with whole tails of shorter tiers while they fit, then by cutting
    one. So every sequence but the partition's last is exactly as long as its tier.

    Documents of different kinds keep their tails apart, so they never share a sequence,
    and each kind has a last one; the kinds share step groups.
    """

    def __init__(self, partition: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.first = partition << 33
        self.kinds: dict[object, dict[int, deque]] = {}
        self._turn_to(None)
        self.n_sequences = 0
        self.of_tier = dict.fromkeys(tiers, 0)
        self.rows: list[tuple] = []

    def _turn_to(self, kind) -> None:
        self.kind, self.tails = kind, self.kinds.setdefault(kind, {t: deque() for t in self.tiers})

    def add(self, doc_id, ids: np.ndarray, kind=None) -> None:
        self._turn_to(kind)
        longest = self.tiers[0]
        full = len(ids) - len(ids) % longest
        for start in range(0, full, longest):
            self._close(longest, [(doc_id, start, ids[start:start + longest], len(ids))])
        if full < len(ids):
            # A copy, so that the rest of a long document is freed.
            self._route((doc_id, full, ids[full:].copy(), len(ids)))

    def _route(self, piece: tuple) -> None:
        self.tails[min(t for t in self.tiers if t >= len(piece[2]))].append(piece)

    def _close(self, tier: int, pieces: list[tuple]) -> None:
        """Write out a sequence; groups of a tier hold equally many sequences, hence tokens."""
        group = self.of_tier[tier] // max(1, self.step_tokens // tier)
        group_id = self.first + group * len(self.tiers) + self.tiers.index(tier)
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens,
                              self.first + self.n_sequences, offset, tier, group_id, self.kind))
            offset += len(ids)
        self.n_sequences += 1
        self.of_tier[tier] += 1

    def _fill(self, tier: int) -> bool:
        """Build one sequence of a tier; False, with all tails kept, if tokens run out."""
        pieces, gap = [], tier
        while gap:
            fitting = next((t for t in self.tiers if t <= max(gap, tier if not pieces else 0) and self.tails[t]), None)
            if fitting is None:
                fitting = next((t for t in reversed(self.tiers) if self.tails[t]), None)
            if fitting is None:
                for piece in pieces:
                    self._route(piece)
                return False
            doc_id, start, ids, doc_tokens = self.tails[fitting].popleft()
            if len(ids) > gap:
                self._route((doc_id, start + gap, ids[gap:], doc_tokens))
                ids = ids[:gap]
            pieces.append((doc_id, start, ids, doc_tokens))
            gap -= len(ids)
        self._close(tier, pieces)
        return True

    def pack(self) -> None:
        """Build sequences while a tail of any tier can be completed."""
        for kind in self.kinds:
            self._turn_to(kind)
            for tier in self.tiers:
                while self.tails[tier] and self._fill(tier):
                    pass

    def finish(self) -> None:
        """Put what is left of each kind, less than one sequence of its tier, into a last one."""
        self.pack()
        for kind in self.kinds:
            self._turn_to(kind)
            left = [piece for t in self.tiers for piece in self.tails[t]]
            if left:
                self._close(self.tiers[0], left)
            for tails in self.tails.values():
                tails.clear()

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, ranks_file: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", kind_col: str | None = None) -> DataFrame:
    """Cut and pack every document's ids into sequences; one row per piece.

    A document is its text's ids and a closing id 0; NULL and empty texts are that one
    id. Returns the id, `start` (the document's ids before the piece), `length`,
    `ids_crc32` (of the ids as little-endian unsigned 32-bit integers), `doc_tokens`,
    `sequence_id`, `offset` (in the sequence), `tier` and `step_group`. Sequences have
    their tier's length; only the last of each partition may be shorter, and is padded to
    the longest tier by whoever builds the tensors. A step group holds sequences of one
    tier with `step_tokens` ids together. Documents that differ in `kind_col`, such as their
    language, never share a sequence; the column is returned too, and each partition has a
    last sequence for each of its values.

    Each partition is packed on its own, in one pass and without a shuffle. Repeated rows
    are packed as often as they occur; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType
    kinds = [kind_col] if kind_col else []
    schema = T.StructType([T.StructField(id_col, id_type), *(T.StructField(f, T.LongType()) for f in PIECE_FIELDS), *(docs.schema[k] for k in kinds)])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId(), tiers, step_tokens)
        out = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [types[0], *[pa.int64()] * len(PIECE_FIELDS), *types[2:]])], [id_col, *PIECE_FIELDS, *kinds])
        types = []
        for batch in batches:
            types = batch.schema.types
            own = batch.column(2).to_pylist() if kinds else [None] * len(batch)
            for doc_id, text, kind in zip(batch.column(0).to_pylist(), batch.column(1), own):
                packer.add(doc_id, document_ids(text.as_py(), ranks_file), kind)
            packer.pack()
            if rows := packer.take():
                yield out()
        packer.finish()
        if rows := packer.take():
            yield out()

    return docs.select(id_col, text_col, *kinds).mapInArrow(pack, schema)
