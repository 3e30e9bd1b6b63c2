"""Diagnoses and medications that occur together, and how often such patients come back within 30 days."""

from __future__ import annotations

from functools import reduce
from math import exp, lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.measures import readmitted_within_30_days
from wardstat.functions.text import trim_spaces
from wardstat.plans.encounters import encounter_key
from wardstat.sources.sinks import stage

DIAGNOSES = ("diag_1", "diag_2", "diag_3")
MEDICATIONS = ("metformin", "glipizide", "glyburide", "pioglitazone", "rosiglitazone", "insulin")
TERMS = 4096


def _log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def chance_of_at_least(hits: int, drawn: int, marked: int, total: int) -> float:
    """The chance that `drawn` of `total` things, taken without replacement, include at least `hits` of the `marked` ones."""
    if hits <= max(0, drawn + marked - total):
        return 1.0
    if hits > min(drawn, marked):
        return 0.0
    if hits * total <= drawn * marked:  # the other side of the mean has the smaller terms
        return 1.0 - chance_of_at_least(drawn - hits + 1, drawn, total - marked, total)
    term = exp(_log_choose(marked, hits) + _log_choose(total - marked, drawn - hits) - _log_choose(total, drawn))
    chance, at = 0.0, hits
    while term > 1e-17 * chance:
        x = np.arange(at, at + TERMS, dtype=float)
        terms = term * np.cumprod(np.append(1.0, (marked - x) * (drawn - x) / ((x + 1) * (total - marked - drawn + x + 1))))
        chance, term, at = chance + float(terms[:-1].sum()), float(terms[-1]), at + TERMS
    return min(1.0, chance)


def encounter_items(raw: DataFrame) -> DataFrame:
    """(items, readmitted) per encounter, from its latest lines: by time of ingestion, then file. Repeated and tied lines are united."""

    def item(column: str, label: str) -> F.Column:
        value = trim_spaces(column)
        return F.when(~value.isin("", "?", *(["No"] if column in MEDICATIONS else [])), F.concat(F.lit(f"{label} "), value))

    items = F.array_compact(F.array(*(item(c, "diagnosis") for c in DIAGNOSES), *(item(c, c) for c in MEDICATIONS)))
    lines = raw.select(encounter_key().alias("encounter_id"), "ingested_at", "file_id", items.alias("items"), F.coalesce(readmitted_within_30_days(), F.lit(False)).cast("bigint").alias("readmitted"))
    versions = lines.where("encounter_id IS NOT NULL").groupBy("encounter_id", "ingested_at", "file_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), F.max("readmitted").alias("readmitted")
    )
    latest = versions.groupBy("encounter_id").agg(F.max(F.struct("ingested_at", "file_id", "items", "readmitted")).alias("latest"))
    return latest.select("latest.items", "latest.readmitted")


def diagnosis_patterns(raw: DataFrame, min_encounters: int = 30, min_per_10_000: int = 1) -> DataFrame:
    """Every set of two or more items that enough encounters hold together, with their 30-day readmissions.

    Encounters with the same items are counted once, with their number. Sets grow by
    one item at a time, in order, and only frequent ones grow on: a set can't be more
    frequent than the one it grew from. Between steps an encounter keeps, per frequent set
    that it holds, the set's number and the items that may still follow. `adjusted_p` is the
    chance of at least as many readmissions among as many random encounters, times the
    number of sets looked at.
    """
    baskets = stage(encounter_items(raw).groupBy("items").agg(F.count(F.lit(1)).alias("n"), F.sum("readmitted").alias("r")), "item-sets")
    total, readmitted = baskets.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("r"), F.lit(0))).first()
    enough = max(min_encounters, -(-total * min_per_10_000 // 10_000))

    frequent = []
    held = baskets.select(F.lit(0).cast("bigint").alias("grew_from"), F.col("items").alias("rest"), "n", "r")
    while True:
        grown = held.select("grew_from", "rest", "n", "r", F.posexplode("rest").alias("skipped", "item")).withColumn("rest", F.slice("rest", F.col("skipped") + 2, F.size("rest")))
        counted = grown.groupBy("grew_from", "item").agg(F.sum("n").alias("encounters"), F.sum("r").alias("readmit_30_day_count")).where(F.col("encounters") >= enough)
        if frequent:
            shorter = frequent[-1].select(F.col("number").alias("grew_from"), "pattern")
            counted = counted.join(shorter, "grew_from").withColumn("pattern", F.array_append("pattern", F.col("item")))
        else:
            counted = counted.withColumn("pattern", F.array("item"))
        counted = stage(counted.withColumn("number", F.monotonically_increasing_id()), "frequent-sets")
        frequent.append(counted)
        if counted.isEmpty():
            break
        numbers = counted.select("grew_from", "item", "number")
        held = stage(grown.where(F.size("rest") > 0).join(numbers, ["grew_from", "item"]).select(F.col("number").alias("grew_from"), "rest", "n", "r"), "held-sets")

    found = reduce(DataFrame.union, frequent[1:] or frequent)
    tested = found.count()

    @F.pandas_udf("double")
    def adjusted(hits: pd.Series, drawn: pd.Series) -> pd.Series:
        return pd.Series([min(1.0, tested * chance_of_at_least(int(h), int(d), readmitted, total)) for h, d in zip(hits, drawn)], dtype=float)

    return found.select(
        F.col("pattern").alias("items"),
        "encounters",
        "readmit_30_day_count",
        (F.col("readmit_30_day_count") / F.col("encounters")).alias("readmit_30_day_rate"),
        adjusted("readmit_30_day_count", "encounters").alias("adjusted_p"),
    )
