"""Packing and token shards: exact round trips through a public vocabulary."""

from __future__ import annotations

import glob
import os
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pytest

from strongroom.llm.jobs import ranks_file
from strongroom.llm.packing import TIERS, pack_documents
from strongroom.llm.token_shards import permute, read_records, write_token_shards
from strongroom.llm.tokens import DOCUMENT_END, document_ids, encoding, tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")


def test_every_id_is_packed_once(odd_docs, odd_rows, no_docs):
    ids = {r[0]: document_ids(r[1], ranks_file()) for r in odd_rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs, ranks_file()).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, own in ids.items():
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(own))
            assert r.ids_crc32 == zlib.crc32(own[at:at + r.length].tobytes())
            at += r.length
        assert at == len(own)
    short = 0
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= TIERS[0]
        short += at != rows[0].tier
    assert short <= odd_docs.rdd.getNumPartitions()
    assert pack_documents(no_docs, ranks_file()).count() == 0


def test_long_white_space_is_encoded(spark):
    text = "one" + " " * 1_200_000 + "two"
    ids = document_ids(text, ranks_file())
    assert encoding(ranks_file()).decode(ids[:-1].tolist()) == text and ids[-1] == DOCUMENT_END
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert sum(r.length for r in pack_documents(docs, ranks_file()).collect()) == len(ids)


def test_both_encoders_agree(odd_rows):
    for text in [*(r[1] or "" for r in odd_rows), "a<|endoftext|>b", "it's  1\u00bd \n\n x\t "]:
        assert document_ids(text, ranks_file())[:-1].tolist() == tokenizer(ranks_file()).encode(text).ids


def test_permutation():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(permute(np.arange(size), size, key=7)) == list(range(size))
    assert list(permute(np.arange(100), 100, 7)) != list(permute(np.arange(100), 100, 8))


def test_shards_hold_every_id_in_slot_order(odd_docs, odd_rows, scratch_dir, no_docs):
    place = f"{scratch_dir}/shards-{uuid.uuid4().hex}"
    index = write_token_shards(odd_docs, place, ranks_file(), key=3, record_ids=64, shard_records=100).collect()
    shards = sorted(glob.glob(f"{place}/part-*"))
    assert sorted(r.slot for r in index) == list(range(len(index))) and len(shards) == -(-len(index) // 100)
    for r in index:
        record = read_records(shards[r.shard], r.byte_offset // 128, 1, record_ids=64)[0]
        assert r.ids_crc32 == zlib.crc32(record[:-1].tobytes()) and record[-1] == 0
    every = np.sort(np.concatenate([read_records(s, record_ids=64).ravel() for s in shards]))
    given = np.sort(np.concatenate([document_ids(r[1], ranks_file()) for r in odd_rows]))
    assert np.array_equal(every[every > 0], given[given > 0])
    assert {d for r in index for d in r.doc_ids} == {r[0] for r in odd_rows}
    assert write_token_shards(no_docs, f"{place}-none", ranks_file()).count() == 0
