"""Score texts with a byte-wise language model: prediction by partial matching.

A trie holds how often each byte followed each context of up to five bytes. A byte
is predicted from the longest known context. If it never followed there, the model
pays for an escape, whose share is half a count from each different follower, and tries the
next shorter context, leaving out the bytes already ruled out (symbol exclusion).
What remains in the end is shared evenly by the bytes never seen. Which bytes are
ruled out depends on the context alone, so every denominator is worked out once,
when the trie is built.

Counting is a distributed sum over all texts. The trie is built in parts: strings
whose contexts end in the same bytes share one, and every part has the complete
counts of the shortest strings. A byte's score depends only on the few bytes before
it, so each different string is scored once. Tasks hold the scores of the strings
used most; a text's other strings are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.common import in_small_batches, read, stage

ORDER = 5
#: Strings of up to so many bytes are known to all parts of the trie.
SHARED = 3
#: Different strings that a task counts before it sends them on, and about how many a part of the trie scores.
COUNTED_STRINGS, STRINGS_PER_PART = 1_000_000, 200_000
#: How much text is counted, and how much is scored, at once.
SLICE_BYTES, SCORED_BYTES = 4 << 20, 1 << 20
COUNTED_ROWS = 2500
SYMBOLS = 256
#: What each string gives up of its count for escapes.
DISCOUNT = 0.5
#: Tells the end of a text, and fills the context before its start.
END = b"\0"

#: Words whose counts, and strings whose scores, every task holds; others are looked up by a join.
COMMON_WORDS, COMMON_STRINGS = 1 << 18, 1 << 22
END_WORD = b" "


def folded(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower()


def strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte and the `ORDER` before it as one number. Also where each text starts."""
    data = np.frombuffer(b"".join(END * ORDER + t + END for t in texts), np.uint8)
    keys = np.zeros(len(data) - ORDER, np.uint64)
    for back in range(ORDER + 1):
        keys |= data[ORDER - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    lengths = np.array([len(t) + 1 + ORDER for t in texts])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    real = np.ones(len(keys), bool)
    for back in range(1, ORDER + 1):
        real[starts[1:] - back] = False
    return keys[real], starts - ORDER * np.arange(len(texts))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = run_starts(keys)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


class Table(NamedTuple):
    """A hash table: rows grouped by bucket, looked up for many keys at once."""

    keys: np.ndarray
    starts: np.ndarray
    shift: int

    @staticmethod
    def bucket(keys: np.ndarray, shift: int) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(shift)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> tuple[Table, np.ndarray]:
        """The table, and the order its rows are in."""
        bits = max(4, int(len(keys)).bit_length() + 1)
        buckets = cls.bucket(keys, 64 - bits)
        order = np.argsort(buckets, kind="stable")
        starts = np.r_[0, np.cumsum(np.bincount(buckets, minlength=1 << bits))].astype(np.int32)
        return cls(keys[order], starts, 64 - bits), order

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 if there is none."""
        buckets = self.bucket(keys, self.shift)
        at, end = self.starts[buckets], self.starts[buckets + 1]
        rows = np.full(len(keys), -1, np.int32)
        open_ = np.flatnonzero(at < end)
        at, end, wanted = at[open_], end[open_], keys[open_]
        while len(open_):
            hit = self.keys[at] == wanted
            rows[open_[hit]] = at[hit]
            at = at + 1
            go = ~hit & (at < end)
            open_, at, end, wanted = open_[go], at[go], end[go], wanted[go]
        return rows


class Level(NamedTuple):
    """What the model knows about one context length, in log10.

    Of each string (a context and the byte after it): its `count`, and its `share` if
    this context is the longest known. Of each context: what an escape costs from
    there (`leave`); and for the next shorter context, once this one's followers are
    ruled out, what remains for a further escape (`kinds_left`) and in all (`left`).
    """

    strings: Table
    count: np.ndarray
    share: np.ndarray
    contexts: Table
    leave: np.ndarray
    kinds_left: np.ndarray
    left: np.ndarray


def build_trie(keys: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray] | None = None) -> list[Level]:
    """The levels from the longest contexts to the empty one, from counts of strings of `ORDER` + 1 bytes.

    For a part of the trie, `shared` has the counts of all strings of `SHARED` bytes.
    """
    levels, sums = [], []
    for order in range(ORDER, -1, -1):
        if shared and order + 1 == SHARED:
            keys, counts = shared
        keys, counts = merged(keys & np.uint64((1 << 8 * (order + 1)) - 1), counts)
        first = run_starts(keys >> np.uint64(8))
        sums.append((keys, counts.astype(float), keys[first] >> np.uint64(8), np.add.reduceat(counts, first).astype(float), np.diff(np.r_[first, len(keys)]).astype(float)))
    for depth, (keys, counts, names, total, kinds) in enumerate(sums):
        context = np.repeat(np.arange(len(names)), kinds.astype(int))
        if depth < ORDER:
            below_keys, below_counts, below_names, below_total, below_kinds = sums[depth + 1]
            shorter_strings = keys & np.uint64((1 << 8 * (ORDER - depth)) - 1)
            ruled_out = np.bincount(context, below_counts[np.searchsorted(below_keys, shorter_strings)], len(names))
            shorter = np.searchsorted(below_names, names & np.uint64((1 << 8 * (ORDER - depth - 1)) - 1))
            kinds_left = below_kinds[shorter] - kinds
            left = below_total[shorter] - ruled_out
        else:
            kinds_left = left = SYMBOLS - kinds
        strings_, row = Table.build(keys)
        contexts, context_row = Table.build(names)
        with np.errstate(divide="ignore"):
            by_string = (np.log10(counts - DISCOUNT), np.log10((counts - DISCOUNT) / total[context]))
            by_context = (np.log10(DISCOUNT * kinds / total), np.log10(DISCOUNT * kinds_left), np.log10(left))
        levels.append(Level(strings_, *(a[row].astype(np.float32) for a in by_string), contexts, *(a[context_row].astype(np.float32) for a in by_context)))
    return levels


def byte_scores(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 of the probability of each string's last byte after the bytes before it."""
    scores = np.zeros(len(keys))
    open_ = np.arange(len(keys))
    kinds_left = left = np.full(len(keys), np.nan, np.float32)  # not a number: no context known so far
    for depth, level in enumerate(levels):
        wanted = keys[open_] & np.uint64((1 << 8 * (ORDER - depth + 1)) - 1)
        row = level.strings.find(wanted)
        hit = row >= 0
        first = np.isnan(left[hit])
        scores[open_[hit]] += np.where(first, level.share[row[hit]], level.count[row[hit]] - left[hit])
        open_, wanted, kinds_left, left = open_[~hit], wanted[~hit], kinds_left[~hit], left[~hit]
        row = level.contexts.find(wanted >> np.uint64(8))
        known = row >= 0
        first = np.isnan(left[known])
        # If the longer context ruled out all this one offers, moving on costs nothing.
        cost = np.where(np.isneginf(kinds_left[known]), 0, kinds_left[known] - np.where(np.isneginf(left[known]), 0, left[known]))
        scores[open_[known]] += np.where(first, level.leave[row[known]], cost)
        kinds_left[known], left[known] = level.kinds_left[row[known]], level.left[row[known]]
    # Bytes that never occurred share what remains evenly.
    scores[open_] -= np.where(np.isnan(left), np.log10(SYMBOLS), left)
    return scores


def slices(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts, together about `size` bytes or a single longer one."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def count_strings(texts: DataFrame) -> DataFrame:
    """(string, n, uses) over all rows of `texts` (text, training): strings of `ORDER` + 1 bytes as longs.

    `n` counts them in training texts, `uses` in all. Tasks sum before they send.
    """

    def sums(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["string", "n", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        keys, counts = none
        for batch in in_small_batches(batches, COUNTED_ROWS):
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for training in (True, False):
                for part in slices([folded(text) for text, learnt in rows if learnt == training]):
                    new, uses = np.unique(strings(part)[0], return_counts=True)
                    keys, counts = merged(np.concatenate([keys, new]), np.concatenate([counts, np.stack([uses * training, uses], axis=1)]))
                    if len(keys) > COUNTED_STRINGS:
                        yield sums(keys, counts)
                        keys, counts = none
        yield sums(keys, counts)

    return texts.mapInArrow(count, "string long, n long, uses long").groupBy("string").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def score_strings(counts: DataFrame) -> DataFrame:
    """(string, uses, score) of all `counts`: log10 of the probability of each string's last byte after those before it."""
    short = counts.where("n > 0").groupBy(F.col("string").bitwiseAND(F.lit((1 << 8 * SHARED) - 1)).alias("short")).agg(F.sum("n").alias("n")).toArrow()
    sent = counts.sparkSession.sparkContext.broadcast((short["short"].to_numpy().view(np.uint64), short["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            keys, n = table["string"].to_numpy().view(np.uint64), table["n"].to_numpy()
            scores = byte_scores(build_trie(keys[n > 0], n[n > 0], sent.value), keys)
            yield from table.select(["string", "uses"]).append_column("score", pa.array(scores)).to_batches()

    context_end = F.shiftright("string", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    parts = counts.repartition(counts.count() // STRINGS_PER_PART + 1, context_end)
    return parts.mapInArrow(score, "string long, uses long, score double")


def least_common_uses(scored: DataFrame) -> int:
    """How often a string must be used to be among the `COMMON_STRINGS` that tasks hold."""
    sizes = scored.groupBy("uses").agg(F.count(F.lit(1)).alias("n")).toArrow().sort_by([("uses", "descending")])
    fit = int((np.cumsum(sizes["n"].to_numpy()) <= COMMON_STRINGS).sum())
    return sizes["uses"][fit - 1].as_py() if fit else np.iinfo(np.int64).max


def text_scores(table: Table, scores: np.ndarray, texts: list[bytes]) -> tuple[list[float], list[np.ndarray]]:
    """For each whole text and its end: the sum of its strings' scores, and the strings that `table` doesn't hold."""
    sums, others = [], []
    for part in slices(texts, SCORED_BYTES):
        keys, starts = strings(part)
        row = table.find(keys)
        held = row >= 0
        by_byte = np.zeros(len(keys))
        by_byte[held] = scores[row[held]]
        sums += np.add.reduceat(by_byte, starts).tolist()
        others += np.split(keys[~held].view(np.int64), np.cumsum(np.add.reduceat((~held).astype(np.int64), starts))[:-1])
    return sums, others


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of `texts` (one column), the end of each text counted as a word of its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches, COUNTED_ROWS):
            for part in slices([folded(t) for t in batch.column(0).to_pylist()], 2 * SLICE_BYTES):
                words = Counter(b"\n".join(part).split())
                words[END_WORD] = len(part)
                yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: Column, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) of every row.

    `score` is the trie's log10 probability of the text, A-Z in lower case.
    `base_score` is that of its words and its end, each by its own share of the
    training words, add-one smoothed; `n_known` of them occur in training. Both
    learn from the rows for which `training` holds. Null texts count as empty,
    whose only token is the end. Repeated rows and null ids are scored like others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learnt = rows.where("training").select("text")
    words = stage(count_words(learnt), "word-counts")
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = stage(words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS), "common-words")
    table = common.toArrow()
    known_words = dict(zip(table["word"].to_pylist(), np.log10(table["n"].to_numpy() + 1.0).tolist()))
    by_string = stage(score_strings(stage(count_strings(rows.select("text", "training")), "byte-strings")), "string-scores")
    least = least_common_uses(by_string)
    held = by_string.where(F.col("uses") >= least).select("string", "score").toArrow()
    strings_, order = Table.build(held["string"].to_numpy().view(np.uint64))
    sent = spark.sparkContext.broadcast((strings_, held["score"].to_numpy()[order], known_words))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_strings, held_scores, logs = sent.value
        for batch in in_small_batches(batches):
            texts = [folded(t) for t in batch.column("text").to_pylist()]
            tokens = [[*t.split(), END_WORD] for t in texts]
            found = [[logs[w] for w in t if w in logs] for t in tokens]
            scores, unscored = text_scores(held_strings, held_scores, texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("doc_id"), batch.column("training"),
                    pa.array([len(t) for t in tokens], pa.int64()), pa.array([len(f) for f in found], pa.int64()), pa.array([sum(f) for f in found], pa.float64()),
                    pa.array([[w for w in t if w not in logs] for t in tokens], pa.list_(pa.binary())), pa.array(unscored, pa.list_(pa.int64())), pa.array(scores, pa.float64()),
                ],
                ["row", "doc_id", "training", "n_tokens", "n_common", "common_sum", "others", "unscored", "common_score"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"row long, doc_id {kind}, training boolean, n_tokens long, n_common long, common_sum double, others array<binary>, unscored array<long>, common_score double"
    scored = stage(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(measure, schema), "scored-texts")
    others = scored.select(F.col("row").alias("of_row"), F.explode("others").alias("other"))
    rare = words.join(common.select("word"), "word", "left_anti")
    by_row = others.join(rare, F.col("other") == F.col("word")).groupBy("of_row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    unscored = scored.select(F.col("row").alias("string_row"), F.explode("unscored").alias("string"))
    rare_scores = unscored.join(by_string.where(F.col("uses") < least), "string").groupBy("string_row").agg(F.sum("score").alias("rare_score"))
    joined = scored.drop("others", "unscored").join(by_row, F.col("row") == F.col("of_row"), "left").join(rare_scores, F.col("row") == F.col("string_row"), "left")
    base = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + vocabulary + 1)))
    return joined.select(
        "doc_id", "training", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of the six sevenths of documents that aren't held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(read(spark, root, "documents"), ~held_out)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
