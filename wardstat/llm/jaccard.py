"""Documents that share most of their word shingles, linked by signature trees.

Two sets that overlap this much differ in few shingles. Cut the range of hashes into
one part more than that: in at least one part both hold exactly the same. So sets
are listed under the content of each part, and linked ones meet in a list. Unlike
single shingles, whole parts are rarely shared by chance, however common the words.
If much less overlap is asked for, parts would be nearly empty; then sets are listed
under their rarest shingles, of which linked ones share one.

Every list is a tree. A leaf holds a set's size and bitmaps of its shingles; a node
over up to sixteen others holds their range of sizes and their bitmaps combined
by OR. All trees are traversed at once, from the roots down, by pairs of nodes.
A pair is pruned if the sizes and the common bits leave no room for a large enough
overlap; two leaves, if they differ in too many bits. What passes is compared
shingle by shingle: first those in one eighth of the range of hashes, which is
enough to part unlike sets, then all.

Groups of thousands of copies would still have to be compared pair by pair. But
only what is connected matters. So each list is compared with its smallest set id
first, which is mostly the same one in all lists of a group, and nodes whose sets are
all known to be connected to each other are pruned as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.common import in_small_batches, numbered, passing_stage, read, stage
from wardstat.llm.components import connected_components

SHINGLE_WORDS, PERCENT = 3, 90
#: Bitmaps have this many longs; nodes have 2**FAN_BITS children.
LONGS, FAN_BITS = 8, 4
#: Shingles are counted in this many classes, to tell common ones from rare ones.
CLASS_BITS = 16
#: From this percentage on, sets are listed by parts of the range of hashes, below it by rare shingles.
PARTS_FROM = 85
#: Where classes of sizes start. The sets of one class are cut into the same parts.
SIZE_CLASSES = np.unique((1.2 ** np.arange(1, 200)).astype(np.int64))
#: Sets to be compared are marked in a bitmap of this many longs, whatever their number.
MARKS = 1 << 18
#: Neighbours are looked for within stretches of this many places of a list.
STRETCH = 4096
HEAD_END = np.uint64(1 << 61)
WHOLE = "concat(head, tail)"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes; shorter texts are one shingle, blank ones none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(words_per_shingle, len(words))
    known: dict[bytes, int] = {}
    hashes = np.fromiter((known[w] if w in known else known.setdefault(w, xxhash.xxh64_intdigest(w)) for w in words), np.uint64, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = _mixed(joined * _ODD + hashes[i : len(words) - size + 1 + i])
    return np.unique(joined)


def _bitmap(found: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * LONGS, np.uint8)
    bits[(found % np.uint64(64 * LONGS)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _parities(found: np.ndarray) -> np.ndarray:
    """A bitmap of which bits an odd number of shingles has: two sets differ in at least as many shingles as bits."""
    counts = np.bincount((found % np.uint64(64 * LONGS)).astype(np.int64), minlength=64 * LONGS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _packed(found: np.ndarray) -> bytes:
    """The upper six bytes of each hash: enough to tell the shingles of two texts apart, in three quarters of the space."""
    return found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    found = np.zeros((len(data) // 6, 8), np.uint8)
    found[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return found.view("<u8").ravel()


def shingle_sets(docs: DataFrame, doc_id: str, text: str, words_per_shingle: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, spare, bits, parities, head, tail) of every row.

    `set_id` is a hash of the set and null if it is empty. `spare` is how many
    shingles share their bit with another of the set. `head` has the shingles in the
    lowest eighth of the range of hashes, `tail` the others. Repeated sets may lack
    both; one row of each has them.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in in_small_batches(batches):
            sets = [shingles(t.as_py(), words_per_shingle) for t in batch.column(1)]
            maps = [_bitmap(s) for s in sets]
            ids = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            new = [i not in seen and not seen.add(i) for i in ids]
            columns = {
                "doc_id": batch.column(0),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array(ids, pa.int64()),
                "spare": pa.array([len(s) - int(np.bitwise_count(m.view(np.uint64)).sum()) for s, m in zip(sets, maps)], pa.int64()),
                "bits": pa.array(list(maps), pa.list_(pa.int64())),
                "parities": pa.array([_parities(s) for s in sets], pa.list_(pa.int64())),
                "head": pa.array([_packed(s[: np.searchsorted(s, HEAD_END)]) if first else None for s, first in zip(sets, new)], pa.binary()),
                "tail": pa.array([_packed(s[np.searchsorted(s, HEAD_END) :]) if first else None for s, first in zip(sets, new)], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return stage(rows.mapInArrow(measure, f"doc_id {id_type}, n_shingles long, set_id long, spare long, bits array<long>, parities array<long>, head binary, tail binary"), "shingle-sets")


def _class_of(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def class_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of the classes, whose number is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in in_small_batches(batches):
            found = _unpacked(b"".join(batch.column(0).to_pylist()))
            total += np.bincount(_class_of(found), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"class": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    counted = sets.where("head is not null").select(F.expr(WHOLE)).mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << CLASS_BITS, np.int64)
    total[counted["class"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return total


def rare_shingles(found: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, one of which every linked set has.

    Linked sets share at least `percent` of either one's shingles. So the share that a
    set may have for itself, and one shingle more, can't all be missing from the other.
    """
    first = len(found) - -(-percent * len(found) // 100) + 1
    return found[np.lexsort((found, counts[_class_of(found)]))[:first]]


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """A key for what a set (sorted hashes) holds in each part of the range of hashes; linked sets share a key.

    The smaller of two linked sets has n shingles, so they differ in at most
    n * (100 - percent) / percent. The class of its size sets the number of parts; a set
    gets keys for each class that a smaller set linked to it may be in.
    """
    low, high = np.searchsorted(SIZE_CLASSES, [-(-percent * len(found) // 100), len(found)], "right").tolist()
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(_mixed(found * _ODD)))
    keys = [np.zeros(0, np.uint64)]
    for size_class in range(low, high + 1):
        parts = int(SIZE_CLASSES[size_class] - 1) * (100 - percent) // percent + 1
        if parts > 1:  # else linked sets are equal
            borders = np.searchsorted(found, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
            names = np.arange(parts, dtype=np.uint64) + np.uint64(size_class << 32)
            keys.append(_mixed(np.diff(sums[np.concatenate([[0], borders, [len(found)]])]) + names * _ODD))
    return np.concatenate(keys)


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """(key, set_id, size): every set under keys of which linked sets share one, mostly without those that no other set is listed under."""
    counts = None if percent >= PARTS_FROM else sets.sparkSession.sparkContext.broadcast(class_counts(sets))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            found = [_unpacked(value.as_py()) for value in batch.column(1)]
            posted = [part_keys(f, percent) if counts is None else rare_shingles(f, percent, counts.value) for f in found]
            if posted:
                times = [len(p) for p in posted]
                ids = np.repeat(batch.column(0).to_numpy(), times)
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(posted).view(np.int64), "set_id": ids, "size": np.repeat([len(f) for f in found], times)})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop sorted rows that are repeated and, all but certainly, those that have a key to themselves; rows at a batch's ends stay."""
        last = None
        for batch in batches:
            rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            new = np.append(last is None or (rows[:1] != last).any(), (rows[1:] != rows[:-1]).any(axis=1))
            last = rows[-1:]
            same = np.diff(rows[new, 0]) == 0
            if new.any():
                yield batch.filter(pa.array(new)).filter(pa.array(np.append(True, same) | np.append(same, True)))

    kinds = "key long, set_id long, size long"
    posted = sets.where("head is not null").select("set_id", F.expr(WHOLE)).mapInArrow(post, kinds)
    return posted.orderBy("key", "set_id").mapInArrow(shared, kinds)


def _close(a: Column, b: Column, percent: int) -> Column:
    """Whether sets a and b (size, parities) can overlap enough: by their sizes, then by the bits in which they differ."""
    differing = reduce(Column.__add__, (F.bit_count(a["parities"][i].bitwiseXOR(b["parities"][i])) for i in range(LONGS)))
    sizes = (a["size"] * 100 >= b["size"] * percent) & (b["size"] * 100 >= a["size"] * percent)
    return sizes & (differing * (100 + percent) <= (a["size"] + b["size"]) * (100 - percent))


def _marked(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of `sets` that `pairs` (a, b) name, and a few others that share a bit with them.

    The marks are small enough for every task, so the other sets' shingles are never shuffled.
    """
    word = F.shiftright("set_id", 6).bitwiseAND(F.lit(MARKS - 1))
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    marks = named.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(set_id & 63 as int)))").alias("marks"))
    return sets.join(F.broadcast(marks), (word == F.col("word")) & (F.expr("bit_get(marks, cast(set_id & 63 as int))") == 1), "left_semi")


def _sifted(pairs: DataFrame, sets: DataFrame, part: Column, passes: Callable[[int, int, int, int, int], bool], name: str) -> DataFrame:
    """Those of `pairs` (a, b) for which `passes` holds: of the shingles in `part` that both and either have, and the sets' sizes."""
    found = _marked(sets.where("head is not null"), pairs).select("set_id", F.struct(F.col("n_shingles").alias("size"), part.alias("part")).alias("set"))
    found = found.dropDuplicates(["set_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            kept = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = _unpacked(one["part"].as_py()), _unpacked(other["part"].as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(passes(both, len(x), len(y), one["size"].as_py(), other["size"].as_py()))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    with passing_stage(found, "compared-sets") as found:
        one = pairs.join(found.toDF("id", "one"), F.col("a") == F.col("id")).select("a", "b", "one")
        both = one.join(found.toDF("id", "other"), F.col("b") == F.col("id")).select("a", "b", "one", "other")
        return stage(both.mapInArrow(compare, "a long, b long"), name)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose sets overlap enough, shingle by shingle."""

    def may_link(both: int, x: int, y: int, one: int, other: int) -> bool:
        """Linked sets differ in at most (100 - percent) / percent of the smaller one, so their heads can't differ in more."""
        return percent * (x + y - 2 * both) <= (100 - percent) * min(one, other)

    def link(both: int, x: int, y: int, one: int, other: int) -> bool:
        return 100 * both >= percent * (x + y - both)

    pairs = stage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    return _sifted(_sifted(pairs, sets, F.col("head"), may_link, "likely-pairs"), sets, F.expr(WHOLE), link, "links")


def _stars(lists: DataFrame) -> DataFrame:
    """(a, b): the smallest set id of each list with every other one in it."""
    smallest = lists.groupBy(F.col("key").alias("of_key")).agg(F.min("set_id").alias("a"))
    return lists.join(smallest, F.col("key") == F.col("of_key")).where("a <> set_id").select("a", F.col("set_id").alias("b")).distinct()


def _in_company(lists: DataFrame, percent: int) -> DataFrame:
    """Rows of lists of three and more with a neighbour of similar size; others can't be linked here. Shorter lists have been compared."""
    order = Window.partitionBy("key", F.floor(F.col("place") / STRETCH)).orderBy("place")
    before = F.lag("size").over(order) * 100 >= F.col("size") * percent
    after = F.col("size") * 100 >= F.lead("size").over(order) * percent
    at_edge = (F.col("place") % STRETCH).isin(0, STRETCH - 1) & (F.col("group_size") > STRETCH)
    near = lists.where("group_size > 2").withColumn("near", at_edge | F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False)))
    return near.where("near").select("key", "set_id", "size")


def _parents(nodes: DataFrame) -> DataFrame:
    alike = (F.count("part") == F.count(F.lit(1))) & (F.min("part") == F.max("part"))
    return nodes.groupBy("key", F.shiftright("place", FAN_BITS).alias("place"), "height").agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.max("spare").alias("spare"),
        F.array(*(F.bit_or(F.col("bits")[i]) for i in range(LONGS))).alias("bits"),
        F.when(alike, F.min("part")).alias("part"),
    )


def _passing(met: DataFrame, percent: int, leaves: bool) -> DataFrame:
    """(key, a, b): the pairs of nodes that can hold linked sets not known to be connected, of all that `met`.

    Each row of `met` has a key and the children of two nodes (`one`, `other`). Inner nodes are
    compared by their common bits, leaves by the bits in which they differ.
    """

    def columns(children: pa.ListArray) -> dict[str, np.ndarray]:
        nodes = children.flatten()
        found = {name: nodes.field(name) for name in ("name", "place", "lo", "hi", "spare", "part")}
        bits = nodes.field("bits").flatten().to_numpy().view(np.uint64).reshape(-1, LONGS)
        return {k: v.fill_null(0).to_numpy() for k, v in found.items()} | {"bits": bits, "alike": found["part"].is_valid().to_numpy(zero_copy_only=False)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            a, b = columns(batch.column(1)), columns(batch.column(2))
            many_a, many_b = (batch.column(i).value_lengths().to_numpy().astype(np.int64) for i in (1, 2))
            times = many_a * many_b
            row = np.repeat(np.arange(len(times)), times)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            i, j = (np.cumsum(many_a) - many_a)[row] + nth // many_b[row], (np.cumsum(many_b) - many_b)[row] + nth % many_b[row]
            ok = a["place"][i] < b["place"][j] if leaves else a["place"][i] <= b["place"][j]
            ok &= ~(a["alike"][i] & b["alike"][j] & (a["part"][i] == b["part"][j]))
            ok &= (a["hi"][i] * 100 >= b["lo"][j] * percent) & (b["hi"][j] * 100 >= a["lo"][i] * percent)
            row, i, j = row[ok], i[ok], j[ok]
            least = a["lo"][i] + b["lo"][j]
            if leaves:
                differing = np.bitwise_count(a["bits"][i] ^ b["bits"][j]).sum(axis=1, dtype=np.int64)
                ok = differing * (100 + percent) <= least * (100 - percent)
            else:
                common = np.bitwise_count(a["bits"][i] & b["bits"][j]).sum(axis=1, dtype=np.int64)
                ok = (np.minimum(a["spare"][i], b["spare"][j]) + common) * (100 + percent) >= least * percent
            keys = batch.column(0).to_numpy()[row[ok]]
            yield pa.RecordBatch.from_pydict({"key": keys, "a": a["name"][i[ok]], "b": b["name"][j[ok]]})

    return met.mapInArrow(compare, "key long, a long, b long")


def _traverse(leaves: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets not known to be connected that pass every node above them, over all trees at once.

    `leaves` has key, place, height (of its tree), set_id, lo, hi, spare, bits,
    parities and part (the component known so far). Nodes that pass meet with all their
    children in one row, so a pair of nodes costs one row, not one for each pair below it.
    """
    levels = [leaves]
    for level in range(1, leaves.agg(F.max("height")).first()[0] or 1):
        levels.append(stage(_parents(levels[-1].where(F.col("height") > level)), "nodes"))
    pairs = None
    for level in reversed(range(len(levels))):
        roots = leaves.where((F.col("height") == level + 1) & (F.col("place") == 0)).select("key", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
        pairs = roots if pairs is None else pairs.union(roots)
        name, bits = (F.col("place"), F.col("bits")) if level else (F.col("set_id"), F.col("parities"))
        node = F.struct(name.alias("name"), "place", "lo", "hi", "spare", "part", bits.alias("bits"))
        children = levels[level].groupBy("key", F.shiftright("place", FAN_BITS).alias("up")).agg(F.collect_list(node).alias("children"))
        one, other = children.toDF("of_one", "up_one", "one"), children.toDF("of_other", "up_other", "other")
        met = pairs.join(one, (F.col("key") == F.col("of_one")) & (F.col("a") == F.col("up_one"))).join(other, (F.col("key") == F.col("of_other")) & (F.col("b") == F.col("up_other")))
        pairs = _passing(met.select("key", "one", "other"), percent, leaves=not level)
        if level:
            pairs = stage(pairs, "node-pairs")
    return pairs.select("a", "b")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root): the connected sets among `sets`, each with the smallest id it can reach."""
    maps = sets.where("set_id is not null").select(F.col("set_id").alias("map_id"), F.struct(F.col("n_shingles").alias("size"), "spare", "bits", "parities").alias("map"))
    maps = stage(maps.dropDuplicates(["map_id"]), "bitmaps")
    lists = numbered(_lists(sets, percent), "key", ["size", "set_id"], "lists")
    near = _stars(lists)
    near = near.join(maps.toDF("id", "one"), F.col("a") == F.col("id")).select("a", "b", "one").join(maps.toDF("id", "other"), F.col("b") == F.col("id"))
    links = _links(near.where(_close(F.col("one"), F.col("other"), percent)), sets, percent)
    parts = connected_components(links)

    longer = _in_company(lists, percent).join(parts, F.col("set_id") == F.col("node"), "left").select("key", "set_id", "size", F.coalesce("root", "set_id").alias("part"))
    longer = numbered(longer, "key", ["part", "size", "set_id"], "lists")
    height = F.ceil(F.round(F.log2("group_size"), 9) / FAN_BITS).alias("height")
    leaves = longer.join(maps, F.col("set_id") == F.col("map_id")).select("key", "place", height, "set_id", "part", F.col("map.size").alias("lo"), F.col("map.size").alias("hi"), "map.spare", "map.bits", "map.parities")
    return connected_components(links.union(_links(_traverse(stage(leaves, "leaves"), percent), sets, percent)))


def similar_document_classes(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the class is named by its smallest id.

    Two texts are linked if their common shingles are at least `percent` of all that
    either holds. Case of A-Z doesn't count; repeated shingles count once. Null,
    empty and blank texts have no shingles and stay alone. Repeated rows each keep
    a row. A row with a null id gets its class, whose name is null only if no member has
    an id. An empty table gives no rows. Other columns are ignored.
    """
    sets = shingle_sets(docs, doc_id, text, words_per_shingle)
    firsts = stage(sets.where("set_id is not null").groupBy(F.col("set_id").alias("of_set")).agg(F.min("doc_id").alias("first_id")), "first-ids")
    roots = similar_sets(sets, percent)
    classes = stage(firsts.join(roots, F.col("of_set") == F.col("node"), "left").select("of_set", "first_id", F.coalesce("root", "of_set").alias("root")), "classes")
    names = classes.groupBy(F.col("root").alias("class")).agg(F.min("first_id").alias("name"))
    named = stage(classes.join(names, F.col("root") == F.col("class")).select("of_set", "name"), "class-names")
    whole = sets.join(named, F.col("set_id") == F.col("of_set"), "left")
    return whole.select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("name")).alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of shingles and class of similar documents of every document."""
    return similar_document_classes(read(spark, root, "documents"))
