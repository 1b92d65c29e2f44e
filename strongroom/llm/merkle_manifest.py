"""A hash tree over a dataset: one root proves every row, one path proves a single row.

Each row is a leaf. Leaves of a group form a tree, and the groups' roots form one more tree.
To judge a changed row, its path to the root is hashed again. A parent hashes its children in
order, so its hash state is copied before every child; a fold resumes the copy at the changed
child and adds only the children to the right of it.

Trees are built in blocks of neighbouring nodes, one task for each block. The roots of the
blocks are the nodes of the next, much smaller layer. On the way back down each block gets the
path that leads from its root to the top. No layer is ever in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from strongroom.plans.stored import stored

#: Nodes of a block, unless the fan-out is larger; it bounds a task's memory, not the results.
BLOCK_NODES = 256

_NODE = "tree string, place long, hash string, size long"
_STEPS = "array<struct<left:string,right:string>>"
_PATH = f"tree string, place long, path {_STEPS}, subroot string, root string"


def row_hash(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of a row's values: each as its length in bytes, a colon and its text, or `-` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _width(fan_out: int) -> int:
    """Nodes of a full block: the greatest power of the fan-out that fits."""
    width = fan_out
    while width * fan_out <= BLOCK_NODES:
        width *= fan_out
    return width


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each `tree` by `order` and add the tree's `size`.

    Rows are dealt out by ranges and numbered inside each; a range then starts where the
    ones before it end. So a tree that holds most rows is numbered by many tasks.
    """
    ranges = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "tree-ranges")
    counts = ranges.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    starts = counts.select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("start"), F.sum("n").over(whole).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return (ranges.withColumn("inside", inside).join(starts, ["tree", "part"])
            .withColumn("place", F.col("start") + F.col("inside") - 1).drop("part", "inside", "start"))


def _families(block: pa.Table, fan_out: int, width: int) -> tuple[list[list[list[str]]], str]:
    """Hash a sorted block up to its root: every parent's children, by level and place, and the root."""
    hashes, size, span, families = block["hash"].to_pylist(), block["size"][0].as_py(), 1, []
    while span < min(size, width):
        families.append([hashes[i:i + fan_out] for i in range(0, len(hashes), fan_out)])
        hashes = [sha256("".join(children).encode()).hexdigest() for children in families[-1]]
        span *= fan_out
    return families, hashes[0]


def _root_of(fan_out: int, width: int) -> Callable[[pa.Table], pa.Table]:
    """A block's root as a node of the next layer."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first = {name: block[name][0].as_py() for name in ("tree", "place", "size")}
        return pa.table({"tree": [first["tree"]], "place": [first["place"] // width], "hash": [_families(block, fan_out, width)[1]],
                         "size": [-(-first["size"] // width)]})

    return build


def _path_to(fan_out: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Lead the path of a block's root on to each node of the block."""

    def lead(block: pa.Table, above: pa.Table) -> pa.Table:
        block, top = block.sort_by("place"), above.to_pylist()[0]
        families, paths = _families(block, fan_out, width)[0], []
        for at in range(len(block)):
            path = []
            for family in families:
                at, slot = divmod(at, fan_out)
                path.append({"left": "".join(family[at][:slot]), "right": "".join(family[at][slot + 1:])})
            paths.append(path + top["path"])
        n = len(block)
        return pa.table([block["tree"], block["place"], pa.array(paths, above.schema.field("path").type), pa.array([top["subroot"]] * n, pa.string()),
                         pa.array([top["root"]] * n, pa.string())], names=["tree", "place", "path", "subroot", "root"])

    return lead


def _fold(fan_out: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Fold each leaf of a block, as received, up to the root of everything."""

    def fold(block: pa.Table, above: pa.Table) -> pa.Table:
        block, top = block.sort_by("place"), above.to_pylist()[0]
        families = _families(block, fan_out, width)[0]
        resume = []  # by level and place: for each child the parent's state before it, and what follows it
        for level in families:
            resume.append([])
            for children in level:
                state, slots = sha256(), []
                for slot, child in enumerate(children):
                    slots.append((state.copy(), "".join(children[slot + 1:]).encode(), "".join(children[:slot]).encode()))
                    state.update(child.encode())
                resume[-1].append(slots)
        upper = [(sha256(step["left"].encode()), step["right"].encode(), step["left"].encode()) for step in top["path"]]
        proofs, roots = [], []
        for at, changed in enumerate(block["received"].to_pylist()):
            steps = []
            for level in resume:
                at, slot = divmod(at, fan_out)
                steps.append(level[at][slot])
            steps += upper
            for before, right, _ in steps:
                state = before.copy()
                state.update(changed.encode() + right)
                changed = state.hexdigest()
            roots.append(changed)
            proofs.append(sha256(b"".join([part for _, right, left in steps for part in (left, right)])).hexdigest())
        n = len(block)
        return pa.table([block["id"], block["hash"], pa.array([top["subroot"]] * n), pa.array([top["root"]] * n), pa.array(proofs), pa.array(roots),
                         pa.array([r == top["root"] for r in roots])],
                        names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return fold


def _blocks(nodes: DataFrame, width: int) -> GroupedData:
    """Nodes in blocks of `width`; with 1, the roots of blocks by the block's number."""
    return nodes.groupBy("tree", F.floor(F.col("place") / width).alias("block"))


def _layers(nodes: DataFrame, fan_out: int, width: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, and so on until every tree has one node left."""
    layers = [nodes]
    while len(layers) == 1 or not layers[-1].where("size > 1").isEmpty():
        below = layers[-1].select("tree", "place", "hash", "size")
        layers.append(stored(_blocks(below, width).applyInArrow(_root_of(fan_out, width), _NODE), "tree-layer"))
    return layers


def _paths(layers: list[DataFrame], tops: DataFrame, fan_out: int, width: int) -> DataFrame:
    """From the paths of the trees' roots down to those of every node of the first of `layers`."""
    for layer in reversed(layers):
        nodes = layer.select("tree", "place", "hash", "size")
        tops = stored(_blocks(nodes, width).cogroup(_blocks(tops, 1)).applyInArrow(_path_to(fan_out, width), _PATH), "tree-paths")
    return tops


def verify_rows(docs: DataFrame, fields: Sequence[str], received: dict[str, str] | None = None, group_col: str = "lang",
                id_col: str = "doc_id", fan_out: int = 2) -> DataFrame:
    """Hash all rows into one tree and check every row, as received, against its root.

    A leaf is the hash of `fields`. The leaves of a group stand in order of `id_col`; every
    `fan_out` neighbours become their hash until one is left, the `subroot`. Subroots, in order
    of their group, become the `root` in the same way. A lone node stays as it is. `received`
    names for some fields the column with the value to check; the others are checked as stored.

    Returns for every row its id, `leaf`, `subroot`, `root`, `proof_sha256` (the hash of all
    siblings on its path, from the leaf up and left to right), `folded_root` (the root that
    the received row leads to) and `verified` (whether that is the root).

    NULL ids and groups come first, and a NULL field has its own mark, so it differs from an
    empty text. Rows with the same id are ordered by their leaf. Repeated rows are leaves of
    their own. Without rows the result is empty. Other columns are ignored.
    """
    width, names = _width(fan_out), {f: f for f in fields} | (received or {})
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(group.alias("tree"), F.col(id_col).alias("id"), row_hash([F.col(f) for f in fields]).alias("hash"),
                       row_hash([F.col(names[f]) for f in fields]).alias("received"))
    leaves = stored(_placed(stored(rows, "leaves"), ["id", "hash"]), "leaves-in-order")
    layers = _layers(leaves, fan_out, width)

    subroots = stored(_placed(layers[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("group"), "hash"), ["group"]), "subroots")
    above = _layers(subroots, fan_out, width)
    root = above[-1].select("tree", "place", F.array().cast(_STEPS).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))
    tops = (_paths(above[:-1], root, fan_out, width).drop("tree", "subroot").join(subroots, "place")
            .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("hash").alias("subroot"), "root"))

    id_type = docs.schema[id_col].dataType.simpleString()
    folded = (_blocks(leaves, width).cogroup(_blocks(_paths(layers[1:-1], tops, fan_out, width), 1))
              .applyInArrow(_fold(fan_out, width), f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"))
    return folded.withColumnRenamed("id", id_col)
