"""How departments stand: at past moments, by the resources they use, and ranked fairly when they are small."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions.measures import percent, readmitted_within_30_days
from wardstat.functions.text import parse_decimal, standardize_text
from wardstat.plans.encounters import valid_raw_lines
from wardstat.plans.kpis import UNKNOWN_DEPARTMENT

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(moment: dt.datetime) -> int:
    aware = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return (aware - EPOCH) // dt.timedelta(microseconds=1)


def month_starts(raw: DataFrame) -> list[dt.datetime]:
    """The first instants of UTC months, from the first at or after the earliest landed encounter line to the first at or after the latest."""
    ingested = F.unix_micros("ingested_at")
    first, last = valid_raw_lines(raw).agg(F.min(ingested), F.max(ingested)).first()
    if first is None:
        return []
    at = EPOCH + dt.timedelta(microseconds=first)
    month, found = dt.datetime(at.year, at.month, 1, tzinfo=dt.timezone.utc), []
    while not found or found[-1] < EPOCH + dt.timedelta(microseconds=last):
        if month >= at:
            found.append(month)
        month = (month + dt.timedelta(days=32)).replace(day=1)
    return found


def department_kpis_as_of(history: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """Visits, mean stay and 30-day readmissions per department from the encounter versions in force at each moment.

    Moments without a time zone are UTC; repeated ones count once. A version enters
    the counts at the first moment it is in force and leaves them at the first one it
    isn't. Only these changes are added up, per department and stay, so a version
    costs the same for one moment as for hundreds.
    """
    spark = history.sparkSession
    at = sorted({_micros(m) for m in moments})
    schema = "as_of timestamp, medical_specialty string, total_visits bigint, avg_los_days double, readmit_30_day_count bigint, readmit_30_day_rate_pct double"
    if not at:
        return spark.createDataFrame([], schema)
    # The number of moments before a point in time is that of the first moment at or after it.
    splits = [-math.inf, *(float(m + 1) for m in at), math.inf]
    far = F.lit(float(at[-1] + 1))
    versions = history.select(
        standardize_text("medical_specialty").alias("medical_specialty"),
        parse_decimal("time_in_hospital").alias("stay"),
        F.coalesce(readmitted_within_30_days(), F.lit(False)).cast("bigint").alias("readmitted"),
        F.unix_micros("valid_from").cast("double").alias("from_micros"),
        F.coalesce(F.unix_micros("valid_to").cast("double"), far).alias("to_micros"),
    )
    placed = Bucketizer(splitsArray=[splits, splits], inputCols=["from_micros", "to_micros"], outputCols=["enters", "leaves"]).transform(versions)
    spans = placed.where("enters < leaves").groupBy("medical_specialty", "stay", "enters", "leaves").agg(F.count(F.lit(1)).alias("n"), F.sum("readmitted").alias("r"))
    changes = F.explode(F.array(F.struct(F.col("enters").alias("at"), "n", "r"), F.struct(F.col("leaves").alias("at"), (-F.col("n")).alias("n"), (-F.col("r")).alias("r"))))
    steps = spans.select("medical_specialty", "stay", changes.alias("c")).groupBy("medical_specialty", "stay", F.col("c.at").cast("int").alias("at")).agg(F.sum("c.n").alias("n"), F.sum("c.r").alias("r"))
    group = Window.partitionBy("medical_specialty", "stay").orderBy("at")
    upto = F.coalesce(F.lead("at").over(group), F.lit(len(at)))
    levels = steps.select("medical_specialty", "stay", "at", upto.alias("upto"), F.sum("n").over(group).alias("n"), F.sum("r").over(group).alias("r"))
    held = levels.where((F.col("n") > 0) & (F.col("at") < F.col("upto")))
    each = held.select("medical_specialty", "stay", "n", "r", F.explode(F.sequence("at", F.col("upto") - 1)).alias("at"))
    kpis = each.groupBy("at", "medical_specialty").agg(
        F.sum("n").alias("total_visits"),
        F.try_divide(F.sum(F.col("stay") * F.col("n")), F.sum(F.when(F.col("stay").isNotNull(), F.col("n")))).alias("mean_stay"),
        F.sum("r").alias("readmit_30_day_count"),
    )
    return kpis.select(
        F.timestamp_micros(F.element_at(F.lit(at), F.col("at") + 1)).alias("as_of"),
        "medical_specialty",
        "total_visits",
        F.round("mean_stay", 2).alias("avg_los_days"),
        "readmit_30_day_count",
        percent("readmit_30_day_count", "total_visits").alias("readmit_30_day_rate_pct"),
    ).orderBy("as_of", "medical_specialty")


def department_resource_use(clean: DataFrame) -> DataFrame:
    """Bed days, tests, procedures and medications per department, with its shares of all visits and bed days; most bed days first."""
    used = clean.groupBy(standardize_text("medical_specialty").alias("medical_specialty")).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.coalesce(F.sum(parse_decimal(F.col("time_in_hospital").cast("string"))), F.lit(0.0)).alias("bed_days"),
        F.avg("num_lab_procedures").alias("avg_lab_procedures"),
        F.avg("num_procedures").alias("avg_procedures"),
        F.avg("num_medications").alias("avg_medications"),
    )
    everything = used.agg(F.sum("total_visits").alias("all_visits"), F.sum("bed_days").alias("all_bed_days"))
    return (
        used.join(F.broadcast(everything))  # one row
        .select(
            "medical_specialty",
            "total_visits",
            "bed_days",
            F.try_divide("total_visits", "all_visits").alias("visit_share"),
            F.try_divide("bed_days", "all_bed_days").alias("bed_day_share"),
            "avg_lab_procedures",
            "avg_procedures",
            "avg_medications",
        )
        .orderBy(F.desc("bed_days"), F.asc("medical_specialty"))
    )


def _rising(a: np.ndarray, n: np.ndarray, power: int) -> np.ndarray:
    """Sum of 1 / (a + j)**power over j < n, for power 1 or 2, without a term per j where n is large."""
    first = np.minimum(n, 32)
    terms = np.arange(32)
    total = np.where(terms < first[:, None], 1.0 / (a + terms) ** power, 0.0).sum(axis=1)
    low, high = a + 32, a + n  # the rest by Euler and Maclaurin

    def tail(x: np.ndarray) -> np.ndarray:
        if power == 1:
            return np.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6)
        return -(1 / x + 1 / (2 * x**2) + 1 / (6 * x**3) - 1 / (30 * x**5) + 1 / (42 * x**7))

    return total + np.where(n > 32, tail(np.maximum(high, low)) - tail(np.full(len(n), low)), 0.0)


def _best_mean(k: np.ndarray, n: np.ndarray, times: np.ndarray, spread: float) -> float:
    """The most likely mean rate if all rates come from a beta distribution with a + b = `spread`."""
    low, high = 0.0, 1.0
    for _ in range(200):
        mean = (low + high) / 2
        slope = (times * (_rising(mean * spread, k, 1) - _rising((1 - mean) * spread, n - k, 1))).sum()
        low, high = (mean, high) if slope > 0 else (low, mean)
        if high - low < 1e-16:
            break
    return (low + high) / 2


def _spread_slope(k: np.ndarray, n: np.ndarray, times: np.ndarray, spread: float) -> float:
    """How the likelihood changes with a + b at the best mean; scaled by its square, so that it keeps its size for large spreads."""
    mean = _best_mean(k, n, times, spread)
    a, b = mean * spread, (1 - mean) * spread
    gain = mean * _rising(a, k, 1) + (1 - mean) * _rising(b, n - k, 1) - _rising(a + b, n, 1)
    return float((times * gain).sum()) * spread**2


def fit_beta(k: np.ndarray, n: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """(mean, a + b) of the beta distribution that makes k of n, each seen `times` times, most likely; a + b may be 0 or infinite."""
    overall = float((times * k).sum() / (times * n).sum())
    if overall in (0.0, 1.0):
        return overall, math.inf
    # The slope in 1 / (a + b) at 0: whether departments differ by more than chance.
    excess = (times * (k * (k - 1.0) / overall + (n - k) * (n - k - 1.0) / (1 - overall) - n * (n - 1.0))).sum()
    if excess <= 0:
        return overall, math.inf
    low, high = -20.0, 60.0
    if _spread_slope(k, n, times, math.exp(low)) <= 0:
        return overall, 0.0
    while high - low > 1e-13 * max(1.0, abs(low)):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        beyond = middle > 30 or _spread_slope(k, n, times, math.exp(middle)) <= 0
        low, high = (low, middle) if beyond else (middle, high)
    spread = math.exp((low + high) / 2)
    return _best_mean(k, n, times, spread), spread


def shrunken_department_rates(std: DataFrame) -> DataFrame:
    """30-day readmission rates of all known departments, pulled towards the overall level the more, the fewer visits they rest on.

    True rates are taken to come from one beta distribution. It is fitted on the driver from
    how many departments have k readmissions in n visits; nearly all of the many
    small departments share a few such pairs.
    """
    counts = std.where(F.col("medical_specialty") != UNKNOWN_DEPARTMENT).groupBy("medical_specialty").agg(
        F.count(F.lit(1)).alias("total_visits"), F.count_if(readmitted_within_30_days()).alias("readmit_30_day_count")
    )
    alike = counts.groupBy("readmit_30_day_count", "total_visits").count().toArrow()
    n, k = F.col("total_visits"), F.col("readmit_30_day_count")
    observed = k / n
    shrunken = F.lit(None).cast("double")
    if alike.num_rows:
        mean, spread = fit_beta(*(c.to_numpy().astype(np.float64) for c in alike.columns))
        shrunken = F.lit(mean) if math.isinf(spread) else (k + mean * spread) / (n + spread)
    return counts.select("medical_specialty", "total_visits", "readmit_30_day_count", observed.alias("observed_rate"), shrunken.alias("shrunken_rate")).orderBy(
        F.desc("shrunken_rate"), F.asc("medical_specialty")
    )
