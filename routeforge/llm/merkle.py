"""A Merkle tree over a dataset's rows, with a proof for each row.

Every row is a leaf; eight consecutive nodes become their parent until one
is left for each group of rows, and the groups' roots join in the same way.
A row is proved by folding it: each parent keeps copies of its half-fed hash,
one before each child, so a fold goes on from the copy before the changed
child and feeds only that child and those to its right.

One task builds and folds four levels of the tree, which is 4,096 nodes at
most, so a group of any size is spread over many tasks. The tasks of the
levels above get only the roots of those below.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeforge.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
#: Levels that one task builds.
LEVELS = 4
PATH = "array<struct<left string, right string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over each value's length in bytes and the value, so that no two rows run together alike."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def number_nodes(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the row's number in its ``tree`` from 0, and ``width``, the number of rows there.

    Rows are cut into ranges, counted by range, and numbered within each, so a
    tree that holds most rows is numbered by many tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    cut = materialize(nodes.repartitionByRange("tree", *keys).withColumn("part", F.spark_partition_id()))
    counts = cut.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy("tree")).alias("width"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*keys))
    numbered = cut.withColumn("within", within).join(starts, ["tree", "part"])
    return materialize(numbered.withColumn("place", F.col("start") + F.col("within") - 1).drop("part", "start", "within"))


class Subtree:
    """The levels of the tree over some consecutive nodes, with the hashes that its parents keep."""

    def __init__(self, digests: list[str], height: int):
        #: Per level and node: the parent's hash as it stood before this child, and the siblings on each side.
        self.levels = []
        for _ in range(height):
            level, parents = [], []
            for start in range(0, len(digests), FANOUT):
                run = digests[start : start + FANOUT]
                state = sha256()
                for slot, child in enumerate(run):
                    level.append((state.copy(), "".join(run[:slot]), "".join(run[slot + 1 :])))
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append(level)
            digests = parents
        self.top = digests

    def path(self, node: int) -> list[tuple]:
        """The node's entries from its own level to the top."""
        found = []
        for level in self.levels:
            found.append(level[node])
            node //= FANOUT
        return found


def fold(digest: str, path: list[tuple]) -> str:
    """The root that follows from ``digest`` in place of the node that ``path`` starts at."""
    for before, _, right in path:
        state = before.copy()
        state.update((digest + right).encode())
        digest = state.hexdigest()
    return digest


def _height(width: int, levels: int) -> int:
    """Levels until one node is left, ``levels`` at most."""
    height = 0
    while width > 1 and height < levels:
        width, height = -(-width // FANOUT), height + 1
    return height


def _tree(nodes: pa.Table, levels: int) -> tuple[pa.Table, Subtree]:
    nodes = nodes.sort_by("place")
    return nodes, Subtree(nodes["digest"].to_pylist(), _height(nodes["width"][0].as_py(), levels))


def build(nodes: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """Node tables from the given one to that of the roots: tree, place, width, digest.

    Each holds the nodes that lie ``levels`` levels above those of the last.
    """
    size = FANOUT**levels

    def climb(group: pa.Table) -> pa.Table:
        group, subtree = _tree(group, levels)
        place, width = group["place"][0].as_py() // size, -(-group["width"][0].as_py() // size)
        return pa.table({"tree": group["tree"][:1], "place": [place], "width": [width], "digest": subtree.top})

    stages, widest = [nodes], nodes.agg(F.max("width")).first()[0] or 1
    while widest > 1 or len(stages) == 1:
        below = stages[-1].select("tree", "place", "width", "digest", F.floor(F.col("place") / size).alias("block"))
        stages.append(materialize(below.groupBy("tree", "block").applyInArrow(climb, "tree string, place long, width long, digest string")))
        widest = -(-widest // size)
    return stages


def _descend(own: list[str], claim: str, levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that continues the path of a subtree's top to each of its nodes, and folds their ``claim``."""

    def descend(nodes: pa.Table, up: pa.Table) -> pa.Table:
        nodes, subtree = _tree(nodes, levels)
        up = up.to_pylist()[0]
        rest = [(sha256(x["left"].encode()), x["left"], x["right"]) for x in up["path"]]
        first = nodes["place"][0].as_py()
        whole = [subtree.path(place - first) + rest for place in nodes["place"].to_pylist()]
        sides = [[{"left": left, "right": right} for _, left, right in path] for path in whole]
        folded = [fold(digest, path) for digest, path in zip(nodes[claim].to_pylist(), whole)]
        return pa.table({name: nodes[name] for name in own} | {
            "path": pa.array(sides, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
            "subroot": pa.array([up["subroot"]] * len(nodes), pa.string()),
            "root": pa.array([up["root"]] * len(nodes), pa.string()),
            "folded_root": folded,
        })

    return descend


def find_paths(stages: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The nodes of the first stage with their ``path`` to the root, and the root that follows from ``received``.

    ``above`` tells for each tree the path that goes on from its root: tree, path, subroot, root.
    """
    size = FANOUT**levels
    upper = above.withColumn("place", F.lit(0).cast("long"))
    for stage in reversed(stages[:-1]):
        claim = "received" if "received" in stage.columns else "digest"
        own = [name for name in stage.columns if name not in ("width", "received")]
        schema = ", ".join(f"{name} {stage.schema[name].dataType.simpleString()}" for name in own)

        nodes = stage.withColumn("block", F.floor(F.col("place") / size)).groupBy("tree", "block")
        heads = upper.select("tree", F.col("place").alias("block"), "path", "subroot", "root").groupBy("tree", "block")
        upper = nodes.cogroup(heads).applyInArrow(_descend(own, claim, levels), f"{schema}, path {PATH}, subroot string, root string, folded_root string")
    return upper


def prove_rows(
    docs: DataFrame, received: Mapping[str, str] | None = None, fields: tuple[str, ...] = FIELDS,
    group: str = "lang", key: str = "doc_id", levels: int = LEVELS,
) -> DataFrame:
    """Build the tree over all rows and prove each one.

    A row's leaf covers ``fields``. Rows of one ``group`` value form a tree in
    ascending order of ``key``; the groups' roots, null first, form the tree
    above. ``received`` names, for fields to be checked, the column that holds
    the value as it was received; other fields count as received whole.

    Returns per row: the key, leaf, subroot (its group's root), root, path
    (per level the joined digests of the siblings to its left and right),
    folded_root (from the received row and the path) and verified (whether
    that is the root). Rows with one key, or none, lie in the order of their
    leaves. An empty table gives no rows.
    """
    received = received or {}
    rows = materialize(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        leaf_digest([F.col(name) for name in fields]).alias("digest"),
        leaf_digest([F.col(received.get(name, name)) for name in fields]).alias("received"),
    ))
    stages = build(number_nodes(rows, ["key", "digest", "received"]), levels)
    groups = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    joined = build(number_nodes(groups, ["name"]), levels)
    root = joined[-1].select("tree", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = find_paths(joined, root, levels).select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return find_paths(stages, above, levels).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
