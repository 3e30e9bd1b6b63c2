"""Merkle manifest of a dataset: one digest that vouches for every row, and a proof per row.

Rows of a group are the leaves of a tree in which each node is the digest of up to
three children; the groups' roots are the leaves of another tree, whose root
stands for the whole table. A record maps a node's digest to the digests of its
descendants, six generations at once, so ten billion rows take four records from top
to bottom. To prove rows, requests start at the root and follow the digits of their rows'
places down the records, those below one node together until they part. At each
node they collect the children they don't follow. Reversed, these lead from the
leaf back to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import numbered, stage

BRANCHES = 3
#: Generations of descendants in a record, and how many nodes the last of them has at most.
GENERATIONS = 6
SPAN = BRANCHES**GENERATIONS
#: Length of a digest as lower-case hex text.
HEX = 64
#: What a request collects at a node: which child it follows, and the digests of the others, joined.
Step = tuple[int, str]
STEPS = "array<struct<digit:int,others:string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over a row's values, each with its length in bytes, so that no two rows read the same. Null reads `-`."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def joint_digest(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def generations_above(leaves: int) -> int:
    """How many generations stand above `leaves` nodes until one is left."""
    count = 0
    while leaves > 1:
        leaves, count = -(-leaves // BRANCHES), count + 1
    return count


def grow(nodes: list[str], generations: int) -> list[str]:
    """The generations over `nodes`, youngest last, each as its joined digests. The first has one node."""
    levels = ["".join(nodes)]
    for _ in range(generations):
        below, width = levels[0], BRANCHES * HEX
        levels.insert(0, "".join(joint_digest(below[i : i + width]) for i in range(0, len(below), width)))
    return levels


def descend(levels: list[str], place: int) -> tuple[str, list[Step]]:
    """Follow the digits of `place` from the top of a record: the digest arrived at, and the steps from top to bottom."""
    node, steps = 0, []
    for depth in range(1, len(levels)):
        target = place // BRANCHES ** (len(levels) - 1 - depth)
        children = levels[depth][node * BRANCHES * HEX : (node + 1) * BRANCHES * HEX]
        digit = target - node * BRANCHES
        steps.append((digit, children[: digit * HEX] + children[(digit + 1) * HEX :]))
        node = target
    return levels[-1][node * HEX : (node + 1) * HEX], steps


def fold(digest: str, upwards: list[Step]) -> str:
    """The root that a leaf and the steps of its proof, from the leaf up, lead to."""
    for digit, others in upwards:
        digest = joint_digest(others[: digit * HEX] + digest + others[digit * HEX :])
    return digest


def _raise(nodes: DataFrame, name: str) -> DataFrame:
    """Records over runs of `SPAN` nodes: (tree, place, size, digest, levels, members), and the next nodes at once.

    `nodes` has tree, place, size (nodes in the tree), digest and member, which travels along.
    """
    tree, member = (nodes.schema[c].dataType.simpleString() for c in ("tree", "member"))

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            levels = [grow([n["digest"] for n in run], min(GENERATIONS, generations_above(size))) for run, size in zip(rows["run"], rows["size"])]
            yield pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "size": -(-rows["size"] // SPAN), "digest": [own[0] for own in levels], "levels": levels, "run": rows["run"]})

    run = F.array_sort(F.collect_list(F.struct("place", "digest", "member"))).alias("run")
    runs = nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("run_place"), "size").agg(run).withColumnRenamed("run_place", "place")
    entries = f"array<struct<place:long,digest:string,member:{member}>>"
    return stage(runs.mapInPandas(make, f"tree {tree}, place long, size long, digest string, levels array<string>, run {entries}"), name)


def _grow_trees(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Records of every tree from the leaves up, until each has a single node."""
    passes = [_raise(nodes, name)]
    while (passes[-1].agg(F.max("size")).first()[0] or 1) > 1:
        passes.append(_raise(passes[-1].select("tree", "place", "size", "digest", F.lit(None).cast("int").alias("member")), name))
    return passes


def _follow(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Requests (tree, place, digest, steps) that stand at a record's top, led on to each node at its bottom."""
    tree = requests.schema["tree"].dataType.simpleString()

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                above = [(s["digit"], s["others"]) for s in row.steps]
                ends = [descend(list(row.levels), i) for i in range(len(row.levels[-1]) // HEX)]
                yield pd.DataFrame({"tree": [row.tree] * len(ends), "place": [row.place * SPAN + i for i in range(len(ends))], "digest": [d for d, _ in ends], "steps": [_as_structs(above + s) for _, s in ends]})

    store = records.select(F.col("digest").alias("of"), "levels").dropDuplicates(["of"])
    met = requests.join(store, F.col("digest") == F.col("of")).select("tree", "place", "steps", "levels")
    return met.mapInPandas(lead, f"tree {tree}, place long, digest string, steps {STEPS}")


def _as_structs(steps: list[Step]) -> list[dict]:
    return [{"digit": d, "others": o} for d, o in steps]


def prove_rows(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    *,
    doc_id: str = "doc_id",
    group: str = "source",
    found: dict[str, Column] | None = None,
) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) of every row.

    `proof` lists the steps from the leaf to the root: the digit of the node among
    its siblings, and the siblings' joined digests. `found` gives the values that a copy of
    the table holds in some columns; `folded_root` is what the copy's row and the
    proof lead to, and `verified` tells if that is the root.

    Leaves ascend by id within their group, groups by name, nulls first and as a
    group of their own. Repeated rows are leaves of their own, alike ones in any order.
    Null values differ from empty ones. A lone row is its group's root, a lone group's
    root that of the table. An empty table gives no rows. Other columns are ignored.
    """
    now = {**{c: F.col(f"`{c}`") for c in columns}, **(found or {})}
    digests = docs.select(
        F.col(f"`{group}`").cast("string").alias("tree"),
        F.col(f"`{doc_id}`").alias("doc_id"),
        row_digest([F.col(f"`{c}`") for c in columns]).alias("digest"),
        row_digest([now[c] for c in columns]).alias("found"),
    )
    leaves = numbered(digests, "tree", ["doc_id", "digest"], "leaves").withColumnRenamed("group_size", "size")
    groups = _grow_trees(leaves.select("tree", "place", "size", "digest", F.struct("doc_id", "found").alias("member")), "manifest")
    roots = numbered(groups[-1].select(F.lit(0).alias("all"), F.col("tree").alias("name"), "digest"), "all", ["name"], "group-roots")
    roots = stage(roots.select(F.col("all").alias("tree"), "place", F.col("group_size").alias("size"), "digest", F.col("name").alias("member")), "group-roots")
    table = _grow_trees(roots, "manifest")

    requests = table[-1].select("tree", "place", "digest", F.array().cast(STEPS).alias("steps"))
    requests = reduce(_follow, reversed(table), requests).select(F.col("place").alias("nth"), "steps")
    top = table[-1].select(F.col("digest").alias("root"))
    named = roots.join(requests, F.col("place") == F.col("nth")).select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "steps")
    below = stage(reduce(_follow, reversed(groups[1:]), named), "requests")
    return _prove_leaves(groups[0], below, roots, top.first())


def _prove_leaves(records: DataFrame, requests: DataFrame, roots: DataFrame, top) -> DataFrame:
    """Lead the requests through the lowest records and fold every leaf back up."""
    root = top and top["root"]
    requests = requests.select(F.col("tree").alias("to_tree"), F.col("place").alias("to_place"), "steps")
    subroots = roots.select(F.col("member").alias("name"), F.col("digest").alias("subroot"))
    here = F.col("tree").eqNullSafe(F.col("to_tree")) & (F.col("place") == F.col("to_place"))
    met = records.join(requests, here).join(subroots, F.col("tree").eqNullSafe(F.col("name"))).select("run", "levels", "steps", "subroot")
    id_type = records.schema["run"].dataType.elementType["member"].dataType["doc_id"].dataType.simpleString()

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                above, levels, proved = [(s["digit"], s["others"]) for s in row.steps], list(row.levels), []
                for i, entry in enumerate(row.run):
                    leaf, steps = descend(levels, i)
                    upwards = (above + steps)[::-1]
                    folded = fold(entry["member"]["found"], upwards)
                    proved.append((entry["member"]["doc_id"], leaf, row.subroot, root, _as_structs(upwards), folded, folded == root))
                yield pd.DataFrame(proved, columns=["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"])

    return met.mapInPandas(prove, f"doc_id {id_type}, leaf string, subroot string, root string, proof {STEPS}, folded_root string, verified boolean")
