"""Mix the sources of a corpus to target weights by Pareto order sampling.

Every document of a source gets the same expected number of copies unless a
preference column says otherwise. The whole part of that number is allocated for
certain. For the fraction p that is left, documents are ranked by the Pareto
order statistic `(u / (1 - u)) / (p / (1 - p))`, with u a hash of the document,
and the lowest ranks are taken until the source's words reach its target.

Only sums travel: words per source, then words per source and slice of the rank
scale. A single slice per source, the one in which the target is reached, is
ranked row by row, so a source holding a third of the corpus costs no more
memory than any other. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.common import WORD, hashed_fraction, read, stage

SLICES = 65536
SEED = 20240601
#: Documents of fewer words are fragments, which a mix takes less often; and the column that says how much less.
FULL_LENGTH, PREFERENCE = 30, "mix_preference"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(docs: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """(source, weight): sources by code point, null last, weigh 1, 2, .. `cycle`, repeating."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    names = docs.select(F.col(source).alias("source")).distinct()
    return names.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int) -> DataFrame:
    """Words each source should contribute: the corpus' words shared out by weight.

    `sizes` has (source, source_size, preferred), `weights` (source, weight). No
    target exceeds `max_copies` times its source; what is cut off there is shared
    by weight among the rest. In order of `limit / weight`, sources are cut up to
    the first one whose share of what is left fits; one pass over the sorted
    sources finds the common level. Sources without a weight get nothing.
    """
    w = weights.select(F.col("source").alias("w_source"), F.col("weight").cast("double"))
    limit = F.col("source_size") * F.lit(float(max_copies))
    rows = sizes.join(w, F.col("source").eqNullSafe(F.col("w_source")), "left").withColumns(
        {"weight": F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)), "limit": limit}
    )
    ratio = F.try_divide("limit", "weight")
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("ratio").asc_nulls_last(), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ratio", ratio).withColumns(
        {
            "left_words": F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("limit"))).over(before), F.lit(0.0)),
            "left_weight": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
        }
    )
    level = F.try_divide("left_words", "left_weight")
    rows = rows.withColumn("level", F.min(F.when(level <= F.col("ratio"), F.struct("ratio", level.alias("value")))).over(everything)["value"])
    target = F.when(F.col("weight") <= 0, 0.0).otherwise(F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
    return rows.select("source", "source_size", "preferred", target.alias("target"))


def _ranked(rows: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    """Adds `whole` (certain copies), `rank` (Pareto order, squeezed into 0..1, null if no fraction is left) and `slice`."""
    expected = F.round(F.least(F.coalesce(F.try_divide(F.col("target") * F.col("preference"), F.col("preferred")), F.lit(0.0)), F.lit(float(max_copies))), 12)
    rows = rows.join(plan, F.col("of_source").eqNullSafe(F.col("source"))).drop("source").withColumn("expected", expected)
    rows = rows.withColumn("whole", F.floor("expected"))
    p, u = F.col("expected") - F.col("whole"), F.col("draw")
    rank = F.when((p > 0) & (F.col("size") > 0), u * (1 - p) / (u * (1 - p) + (1 - u) * p))
    return rows.withColumn("rank", rank).withColumn("slice", F.floor(F.col("rank") * SLICES))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    preference: str | None = None,
    max_copies: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Every row of `docs` as a struct `doc`, with `size`, `source_size`, `target` and `copies`.

    `size` is the document's word count, 0 for a null or blank text; such rows get
    only their whole copies. `weights` has one row per source (`source`,
    `weight`); a null source is a source like any other. With `preference`, a
    column of positive numbers, documents of a source are expected in proportion
    to it. Rows equal in id rank alike and are taken together. The result depends
    on rows and `seed` alone, not on partitioning. An empty table gives no rows.
    """
    liked = F.lit(1.0) if preference is None else F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0))
    keyed = {
        "of_source": F.col(source),
        "size": word_count(F.col(text)),
        "preference": liked,
        "draw": hashed_fraction(F.col(doc_id), F.col(text), seed),
    }
    rows = stage(docs.select(*(c.alias(k) for k, c in keyed.items())), "mix-sizes")
    sizes = rows.groupBy(F.col("of_source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred")
    )
    plan = stage(source_targets(sizes, weights, max_copies), "mix-targets")

    ranked = _ranked(rows, plan, max_copies)
    slices = ranked.groupBy("of_source", "target", "slice").agg(
        F.sum(F.col("whole") * F.col("size")).alias("certain"), F.sum(F.when(F.col("rank").isNotNull(), F.col("size"))).alias("open")
    )
    by_source = Window.partitionBy("of_source")
    slices = slices.withColumns(
        {
            "left": F.col("target") - F.sum("certain").over(by_source),
            "upto": F.sum("open").over(by_source.orderBy(F.col("slice").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)),
        }
    ).where(F.col("slice").isNotNull())
    # The slice in which the source's words reach its target; all lower ones are taken whole.
    edges = slices.where((F.col("upto") > F.col("left"))).groupBy("of_source").agg(
        F.min(F.struct("slice", (F.col("left") - F.col("upto") + F.col("open")).alias("room"))).alias("edge")
    )
    edges = stage(edges.select(F.col("of_source").alias("edge_source"), F.col("edge.slice").alias("edge"), F.col("edge.room").alias("room")), "mix-edges")
    at_edge = ranked.join(edges, F.col("of_source").eqNullSafe(F.col("edge_source")) & (F.col("slice") == F.col("edge")))
    so_far = F.sum("size").over(Window.partitionBy("of_source").orderBy("rank"))
    cuts = at_edge.withColumn("so_far", so_far).groupBy("edge_source", "edge").agg(
        F.max(F.when(F.col("so_far") - F.col("size") / 2 <= F.col("room"), F.col("rank"))).alias("cut")
    )
    cuts = stage(cuts, "mix-cuts")

    everything = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    again = everything.select(
        "doc",
        F.col("doc")[source].alias("of_source"),
        word_count(F.col("doc")[text]).alias("size"),
        (F.lit(1.0) if preference is None else F.greatest(F.coalesce(F.col("doc")[preference].cast("double"), F.lit(0.0)), F.lit(0.0))).alias("preference"),
        hashed_fraction(F.col("doc")[doc_id], F.col("doc")[text], seed).alias("draw"),
    )
    chosen = _ranked(again, plan, max_copies).join(cuts, F.col("of_source").eqNullSafe(F.col("edge_source")), "left")
    drawn = F.col("rank").isNotNull() & (F.col("edge").isNull() | (F.col("slice") < F.col("edge")) | ((F.col("slice") == F.col("edge")) & (F.col("rank") <= F.col("cut"))))
    copies = (F.col("whole") + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int")
    return chosen.select("doc", "size", "source_size", "target", copies.alias("copies"))


def length_preference(text: str) -> Column:
    """How much a document is liked for its length: fragments of under `FULL_LENGTH` words in proportion to it, others fully."""
    return F.least(word_count(F.col(text)) / FULL_LENGTH, F.lit(1.0))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as it was taken."""
    times = F.when(F.col("copies") > 0, F.array_repeat(F.lit(True), F.col("copies"))).otherwise(F.array().cast("array<boolean>"))
    return mixed.select("doc", F.explode(times).alias("copy")).select("doc.*")


def documents_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn, at most three copies each."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source", length_preference("text").alias(PREFERENCE))
    mixed = mix_sources(docs, rotating_weights(docs), preference=PREFERENCE)
    return mixed.select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
