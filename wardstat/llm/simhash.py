"""Near duplicates by SimHash: fingerprints that differ in few bits belong together.

A fingerprint has eight positional bytes. Two that differ in at most d bits share
at least 8 - d of them. An inverted index over positional bytes finds such pairs:
its keys are the values at three positions, chosen so that any four shared
positions contain one of the chosen triples. For each pair that meets, the shared
positional bytes are counted; pairs below the guaranteed minimum are dropped, the
rest are verified bit by bit.

Keys that many fingerprints share aren't paired off. They are split by a fourth
positional byte, which loses nothing, as linked pairs share four. Fingerprints that
crowd even there link through midpoints: two fingerprints at most d bits apart
have one in common that is at most d / 2 bits from either, so listing each one's
surroundings finds all links in time proportional to the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.common import read, stage
from wardstat.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Postings that are paired off directly; longer lists are split further.
SHORT_LIST = 48


def position_triples() -> list[tuple[int, int, int]]:
    """20 triples of the 8 byte positions, at least one of which lies within any four positions."""
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [g for g in groups if len(g) == 3]
    across = [(*pair, other) for i, g in enumerate(groups) for pair in combinations(g, 2) for other in groups[(i + 1) % 3]]
    return [tuple(sorted(t)) for t in inside + across]


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a whole text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    k = min(words_per_shingle, len(words))
    spans = zip((ends - lengths)[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - k + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return hashed(text)


def _byte(fp: Column, position: int) -> Column:
    return F.shiftright(fp, 8 * position).bitwiseAND(F.lit(255))


def _key(fp: Column, number: int, positions: tuple[int, ...]) -> Column:
    """The bytes at `positions` and the number of that choice of positions, as one long."""
    key = F.lit(number).cast("long")
    for p in positions:
        key = F.shiftleft(key, 8).bitwiseOR(_byte(fp, p))
    return key


def _postings(prints: DataFrame, choices: list[tuple[int, ...]]) -> DataFrame:
    keys = F.array(*(_key(F.col("fp"), i, c) for i, c in enumerate(choices)))
    return prints.select("fp", F.explode(keys).alias("key"))


def _linked(a: Column, b: Column, max_bits: int) -> Column:
    """Count the shared positional bytes, then compare the bits."""
    differing = a.bitwiseXOR(b)
    shared = sum(((_byte(differing, p) == 0).cast("int") for p in range(8)), F.lit(0))
    return (shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)


def _by_list_length(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings whose key has a short list of two or more, and the distinct fingerprints of longer lists."""
    lengths = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = stage(postings.join(lengths, "key"), "postings")
    return counted.where(F.col("n") <= SHORT_LIST), counted.where(F.col("n") > SHORT_LIST).select("fp").distinct()


def _pairs(postings: DataFrame, max_bits: int) -> DataFrame:
    left = postings.select("key", F.col("fp").alias("a"))
    right = postings.select("key", F.col("fp").alias("b"))
    return left.join(right, "key").where((F.col("a") < F.col("b")) & _linked(F.col("a"), F.col("b"), max_bits)).select("a", "b")


def _through_midpoints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among crowded fingerprints: those with a common midpoint, each to the smallest."""
    near = [0]
    for flips in range(1, max_bits // 2 + 1):
        near += [sum(1 << b for b in bits) for bits in combinations(range(64), flips)]
    if max_bits % 2:  # one more bit on one side: the midpoint is listed from there as well
        near += [sum(1 << b for b in bits) for bits in combinations(range(64), max_bits // 2 + 1)]
    masks = F.lit([m - (1 << 64) if m >= 1 << 63 else m for m in near])
    spread = prints.select("fp", F.explode(masks).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("mid"))
    lowest = spread.groupBy("mid").agg(F.min("fp").alias("a"), F.max("fp").alias("top")).where("a < top").drop("top")
    links = spread.join(lowest, "mid").where("a <> fp").select("a", F.col("fp").alias("b")).distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) if max_bits % 2 else links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of `prints` (distinct longs `fp`) lying at most `max_bits` apart, directly or through others."""
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4: four of eight bytes must agree, and midpoints need an even distance")
    short, crowded = _by_list_length(_postings(prints, position_triples()))
    links = _pairs(short, max_bits)
    short, crowded = _by_list_length(_postings(crowded, list(combinations(range(8), 4))))
    return links.union(_pairs(short, max_bits)).union(_through_midpoints(crowded, max_bits))


def near_duplicate_classes(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fp, component_id) of every row: the class is named by its smallest id.

    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Repeated rows each keep a row. A row with a null id gets its class, whose
    name is null only if no member has an id. An empty table gives no rows.
    """
    rows = stage(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), words_per_shingle).alias("fp")), "fingerprints")
    prints = stage(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints.select("fp"), max_bits))
    classes = prints.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stage(classes.join(names, "root").select(F.col("fp").alias("class_fp"), "component_id"), "classes")
    return rows.join(named, F.col("fp") == F.col("class_fp")).select("doc_id", "fp", "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    classes = near_duplicate_classes(read(spark, root, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
