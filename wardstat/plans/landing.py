"""Reports over the manifest of landed extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.dominance import dominance_counts

MICROS_PER_DAY = 86_400_000_000


def late_file_report(landing: DataFrame, buckets: int = 256) -> DataFrame:
    """Regular extracts that landed after a file with a later extract window had landed.

    overtaken_by counts the full files with a later extract_to and an earlier
    landed_at; lateness_days is landed_at - extract_to in fractional days.
    """
    full = landing.where(F.col("file_kind") == F.lit("full")).select(
        "file_id", "sender", "extract_to", "landed_at",
        F.unix_micros("landed_at").alias("_landed"), F.unix_micros("extract_to").alias("_window_end"),
    )
    overtaken = dominance_counts(full, "file_id", x="_landed", y="_window_end", out="overtaken_by", buckets=buckets)
    return (
        full.join(overtaken, "file_id")
        .where(F.col("overtaken_by") > 0)
        .select(
            "file_id",
            "sender",
            "extract_to",
            "landed_at",
            ((F.col("_landed") - F.col("_window_end")) / F.lit(MICROS_PER_DAY)).alias("lateness_days"),
            F.col("overtaken_by").cast("bigint").alias("overtaken_by"),
        )
        .orderBy("landed_at", "file_id")
    )
