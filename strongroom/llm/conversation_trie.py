"""A prefix tree over conversations: which beginnings they share, and what sharing saves.

Conversations are dealt out in order of their turns, so those with a common beginning stand
together. Each stretch of them, a shard, becomes a double-array trie: from the node in slot s,
the turn with number t leads to slot BASE[s] + t, which is a node if its CHECK is s. Only nodes on
the way to a shard's first or last conversation can go on in another shard. Shards send partial
sums for these few, which are merged; all other nodes are complete where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.plans.stored import stored

#: Turns after which a shard ends; it bounds a task's memory, not the results.
SHARD_TURNS = 200_000
#: Free slots that are tried for a node's children before they go to the end of the arrays.
TRIES = 16

_HASH_BYTES = 16
_NODES = ("shard long, branch int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, chars long, ends string")
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class DoubleArray:
    """BASE and CHECK of a trie whose turns have the numbers 0, 1, 2, ..."""

    def __init__(self) -> None:
        self.base, self.check, self._free = [0], [0], 1

    def add(self, node: int, turns: list[int]) -> list[int]:
        """Give a node its children, by ascending turn number, and return their slots."""
        at = self._free
        for _ in range(TRIES):
            while at < len(self.check) and self.check[at] >= 0:
                at += 1
            base = at - turns[0]
            if all(base + t >= len(self.check) or self.check[base + t] < 0 for t in turns):
                break
            at += 1
        else:
            base = len(self.check) - turns[0]
        more = base + turns[-1] + 1 - len(self.check)
        self.base += [0] * more
        self.check += [-1] * more
        self.base[node] = base
        for t in turns:
            self.check[base + t] = node
        while self._free < len(self.check) and self.check[self._free] >= 0:
            self._free += 1
        return [base + t for t in turns]


def build_trie(turns: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BASE, CHECK and the dense turn numbers of sorted conversations.

    `turns` holds the conversations' turns one after another, each turn as a number that sorts
    like it; conversation i is `turns[starts[i]:starts[i + 1]]`. Turns are numbered anew in the
    order in which the trie meets them, so that a node's children mostly have neighbouring slots.
    """
    trie, dense = DoubleArray(), np.full(int(turns.max(initial=-1)) + 1, -1)
    met, level = 0, [(0, 0, len(starts) - 1)]
    lengths, depth = np.diff(starts), 0
    while level:
        below = []
        for node, low, high in level:
            low += int(np.searchsorted(lengths[low:high] > depth, True)) if high - low > 1 else int(lengths[low] <= depth)
            if low == high:
                continue
            here = turns[starts[low:high] + depth]
            cuts = [low, *(np.flatnonzero(here[1:] != here[:-1]) + low + 1).tolist(), high]
            children = []
            for a, b in zip(cuts, cuts[1:]):
                if dense[here[a - low]] < 0:
                    dense[here[a - low]], met = met, met + 1
                children.append((int(dense[here[a - low]]), a, b))
            children.sort()
            below += [(slot, a, b) for slot, (_, a, b) in zip(trie.add(node, [c[0] for c in children]), children)]
        level, depth = below, depth + 1
    return np.array(trie.base), np.array(trie.check), dense[turns]


def _way(paths: list[bytes], slots: list[int]) -> dict[int, bytes]:
    """The nodes on the way to a conversation's end, each with a hash of the turns up to it."""
    hashed, way = xxhash.xxh3_128(), {}
    for slot, turn in zip(slots, [b"", *paths]):
        hashed.update(turn)
        way[slot] = hashed.digest()
    return way


def _shard_nodes(shard: int, ids: np.ndarray, hashes: np.ndarray, chars: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """The nodes of one shard's trie; those that other shards may share have a key and partial sums."""
    order, turns = np.unique(hashes, return_inverse=True)
    base, check, turns = build_trie(turns, starts)
    n, lengths = len(base), np.diff(starts)
    n_convs, first, depths, text = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1), np.zeros(n, np.int64)
    at, ways = np.zeros(len(ids), np.int64), ([0], [0])
    for depth in range(int(lengths.max()) + 1):
        alive = np.flatnonzero(lengths >= depth)
        if depth:
            turn = starts[alive] + depth - 1
            at[alive] = base[at[alive]] + turns[turn]
            text[at[alive]] = chars[turn]
            for way, i in zip(ways, (0, len(ids) - 1)):
                if lengths[i] >= depth:
                    way.append(int(at[i]))
        np.add.at(n_convs, at[alive], 1)
        np.minimum.at(first, at[alive], ids[alive])
        depths[at[alive]] = depth
    first_way, last_way = (_way([hashes[j].tobytes() for j in range(starts[i], starts[i + 1])], way) for way, i in zip(ways, (0, len(ids) - 1)))
    keys = first_way | last_way

    nodes = np.flatnonzero(depths >= 0)
    nodes = nodes[np.argsort(-depths[nodes], kind="stable")]
    parent, shared = np.where(nodes > 0, check[nodes], -1), np.isin(nodes, list(keys))
    n_children, n_leaves, saved = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    whole = nodes[~shared]
    np.add.at(n_children, check[whole], 1)
    n_leaves[whole] = n_children[whole] == 0
    saved[whole] = (n_convs[whole] - 1) * text[whole]
    cuts = np.flatnonzero(np.diff(depths[whole])) + 1
    for group in np.split(whole, cuts):  # from the deepest nodes up
        np.add.at(n_leaves, check[group], n_leaves[group])
        np.add.at(saved, check[group], saved[group])

    ends = {}
    cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
    for a, b in zip([0, *cuts], [*cuts, len(at)]):
        ends[int(at[a])] = ",".join(map(str, ids[a:b].tolist()))
    branch = [(s not in last_way) + 2 * (s not in first_way) if s in keys else None for s in nodes.tolist()]
    key_of = lambda slots: pa.array([keys.get(s) for s in slots], pa.binary())
    told = [ends.get(s, "") if s in keys else hashlib.sha256(ends.get(s, "").encode()).hexdigest() for s in nodes.tolist()]
    columns = [np.full(len(nodes), shard), pa.array(branch, pa.int32()), key_of(nodes.tolist()), key_of(parent.tolist()), first[nodes], depths[nodes],
               pa.array(first[parent], mask=parent < 0), n_convs[nodes], n_children[nodes], n_leaves[nodes], saved[nodes], text[nodes], pa.array(told)]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names=[f.split()[0] for f in _NODES.split(", ")])


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into shards and return the nodes of each."""
    held, n_turns, number = [], 0, 0

    def nodes() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        paths, chars = rows["path"].chunk(0), rows["chars"].chunk(0)
        hashes = np.array(paths.flatten().to_pylist(), f"V{_HASH_BYTES}") if len(paths.flatten()) else np.empty(0, f"V{_HASH_BYTES}")
        starts = np.concatenate([[0], np.cumsum(rows["n_turns"].to_numpy())]).astype(np.int64)
        return _shard_nodes((rows["part"][0].as_py() << 32) + number, rows["id"].to_numpy(), hashes, chars.flatten().to_numpy(zero_copy_only=False), starts)

    for batch in batches:
        for start in range(0, len(batch), 1000):
            held.append(batch.slice(start, 1000))
            n_turns += sum(held[-1]["n_turns"].to_pylist())
            if n_turns >= SHARD_TURNS:
                yield nodes()
                held, n_turns, number = [], 0, number + 1
    if held:
        yield nodes()


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined lists of each key, whose pieces stand in order; only one piece is held at a time."""
    current, state = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"]):
            if key != current:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ends.as_buffer())
        yield pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])
    if state:
        yield pa.record_batch([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def _merged(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes that several shards may share, in final form, and each of them as its shards know it."""
    pieces = nodes.where("key is not null")
    sums = stored(pieces.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.first("chars").alias("chars"), F.min("shard").alias("owner"),
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children")]), "shared-nodes")
    children = sums.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    sums = stored(sums.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"), "shared-nodes")

    # What a node adds to its ancestors: in each shard the sums of the whole nodes under it, and in its first shard itself.
    own = sums.select("key", "owner", F.col("conv_id").alias("least"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                      ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    known = stored(pieces.select("shard", "branch", "depth", "key", "n_leaves", "saved_tokens").join(own, "key"), "shared-nodes-by-shard")
    trunk, arm = (Window.partitionBy(*by).orderBy(F.desc("depth")) for by in (["shard"], ["shard", "branch"]))

    def under(whole: str, itself: str) -> Column:
        adds = F.col(whole) + F.when(F.col("shard") == F.col("owner"), F.col(itself)).otherwise(0)
        return F.when(F.col("branch") == 0, F.sum(adds).over(trunk)).otherwise(F.sum(adds).over(arm)).alias(whole)

    below = (known.select("key", under("n_leaves", "leaf"), under("saved_tokens", "saved"))
             .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    lists = pieces.where("ends <> ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    digests = lists.mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    parents = sums.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    final = (sums.join(below, "key").join(digests, "key", "left").join(parents, "parent_key", "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", none)))
    return final.select(*_RESULT), known.select("shard", F.col("key").alias("parent_key"), "least")


def turn_lists(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row a conversation with its `turns` (role and text) in order.

    A NULL place comes first; equal places are ordered by role, then text. NULL roles and texts become empty.
    """
    turn = F.struct(F.col(order_col).alias("place"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    lists = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return lists.select(id_col, F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_nodes(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every distinct beginning of the conversations, as a node of their prefix tree.

    `conversations` has whole-number ids and `turns`, an array of structs of `role` and `text`.
    Conversations that begin with a node's turns are its members; the root has no turn and all
    members. Returns for each node its smallest member as `conv_id`, `depth` (turns), the
    parent's smallest member, `n_convs` (members), `n_children`, `n_leaves` (childless nodes under it,
    itself included), `saved_tokens` (characters that members need not repeat: the last text's
    length for every member but one, summed over the node and all under it) and `ends_sha256` (a
    hash of the members that end there: ids in ascending order, joined by commas).

    NULL turns are empty lists, NULL roles and texts are empty. Conversations without turns are
    members of the root. Rows with the same id are conversations of their own; rows without an id
    are left out. Without conversations there is no node. Other columns are ignored.
    """
    turns = F.coalesce("turns", F.array())
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    paths = stored(conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.size(turns).alias("n_turns"),
        F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))).alias("path"),
        F.transform(turns, lambda t: F.length(text(t)).cast("long")).alias("chars")), "turn-paths")
    in_order = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id").withColumn("part", F.spark_partition_id().cast("long"))
    nodes = stored(in_order.mapInArrow(_tries, _NODES), "trie-nodes")

    shared, known = _merged(nodes)
    whole = (nodes.where("key is null").join(known, ["shard", "parent_key"], "left")
             .withColumn("parent_conv_id", F.coalesce("least", "parent_conv_id")).withColumnRenamed("ends", "ends_sha256"))
    return shared.unionByName(whole.select(*_RESULT))
