"""How certain the readmission rates and efficiency scores of departments are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.measures import readmitted_within_30_days
from wardstat.operators.scale import composite_score, min_max_scale
from wardstat.plans.kpis import EFFICIENCY_WEIGHTS

RESAMPLES = 2000
SUMS = ("visits", "readmitted", "stays", "stay_thousandths")


def _encounter_kinds(weighted: DataFrame) -> DataFrame:
    """(kind, n): what an encounter adds to the sums of each department, and how many encounters add just that."""
    known = F.col("time_in_hospital").isNotNull()
    parts = weighted.groupBy("encounter_id", "medical_specialty").agg(
        F.sum("weight").alias("visits"),
        F.sum(F.when(readmitted_within_30_days(), F.col("weight")).otherwise(0)).alias("readmitted"),
        F.sum(F.when(known, F.col("weight")).otherwise(0)).alias("stays"),
        F.sum(F.when(known, F.round(F.col("time_in_hospital") * 1000).cast("bigint") * F.col("weight")).otherwise(0)).alias("stay_thousandths"),
    )
    kinds = parts.groupBy("encounter_id").agg(F.array_sort(F.collect_list(F.struct("medical_specialty", *SUMS))).alias("kind"))
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))


def resampled_sums(weighted: DataFrame, resamples: int = RESAMPLES, seed: int = 1) -> DataFrame:
    """The `SUMS` of each department in each of `resamples` random resamples of the encounters.

    An encounter is drawn a Poisson-distributed number of times, once on average, with
    all its rows. Such numbers add up to one of the same kind, so all encounters that
    add the same to the sums are drawn together: the work grows with how many kinds of
    them there are. Draws depend on the kind alone, not on how the rows are split.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for kind, n, key in zip(batch["kind"], batch["n"], batch["key"]):
                times = np.random.default_rng([seed, key % 2**64]).poisson(n, resamples)
                for part in kind:
                    added = np.outer([part[s] for s in SUMS], times)
                    sums[part["medical_specialty"]] = sums.get(part["medical_specialty"], 0) + added
        for department, found in sums.items():
            yield pd.DataFrame({"medical_specialty": department, "resample": range(resamples)} | dict(zip(SUMS, found)))

    kinds = _encounter_kinds(weighted).withColumn("key", F.xxhash64("kind"))
    drawn = kinds.mapInPandas(draw, "medical_specialty string, resample int, " + ", ".join(f"{s} bigint" for s in SUMS))
    return drawn.groupBy("resample", "medical_specialty").agg(*(F.sum(s).alias(s) for s in SUMS))


def readmission_rate_intervals(departments: DataFrame, weighted: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """The rate and score of each of `departments` with 95% bootstrap limits.

    `departments` has the KPIs per department, `weighted` the encounter rows behind
    them. Each resample scores the departments against each other anew. A department
    without visits in a resample has no rate there, and that resample is left out.
    """
    departments = departments.select("medical_specialty", "total_visits", "readmit_30_day_rate_pct", "efficiency_score").checkpoint()
    sums = resampled_sums(weighted.join(departments, "medical_specialty", "left_semi"), resamples)
    rated = sums.withColumns({"rate": F.try_divide(F.col("readmitted") * 100, "visits"), "stay": F.try_divide(F.col("stay_thousandths") / 1000, "stays")})
    scaled = min_max_scale(rated, ["stay", "rate"], within=["resample"])
    scored = composite_score(scaled, dict(zip(("stay_scaled", "rate_scaled"), EFFICIENCY_WEIGHTS)), "score", scale=9)
    limits = scored.groupBy("medical_specialty").agg(*(F.percentile(c, F.array(F.lit(0.025), F.lit(0.975))).alias(c) for c in ("rate", "score")))
    has_score = F.col("efficiency_score").isNotNull()
    return departments.join(limits, "medical_specialty", "left").select(
        "medical_specialty",
        "total_visits",
        "readmit_30_day_rate_pct",
        F.col("rate")[0].alias("rate_low"),
        F.col("rate")[1].alias("rate_high"),
        "efficiency_score",
        F.when(has_score, F.col("score")[0]).alias("score_low"),
        F.when(has_score, F.col("score")[1]).alias("score_high"),
    )
