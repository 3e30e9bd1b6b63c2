"""Prepare a training corpus: keep good documents, drop near copies, mask personal data, mix sources, encode.

Each stage takes the documents that the one before it kept and returns documents
again; the last returns token ids. Stages are written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import mixing, pieces, quality, simhash, surrogates
from wardstat.llm.common import read, stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones among them, scores at least 0.5."""
    model = quality.fit_classifier(docs, read(spark, sf_dir, "labels").select("doc_id", "quality"))
    return quality.score_quality(docs, model).where("score >= 0.5").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id, once.

    Rows are told apart by id and text, so different texts with one id, or without any, count as documents of their own.
    """
    key = F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    classes = stage(simhash.near_duplicate_classes(rows.select("key", "doc.text"), doc_id="key"), "classes")
    copies = stage(classes.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct(), "copies")
    repeated = classes.groupBy(F.col("doc_id").alias("again")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stage(repeated.select("again"), "repeated-rows")
    firsts = rows.join(copies, F.col("key") == F.col("copy"), "left_anti")
    is_repeated = F.col("key") == F.col("again")
    once = firsts.join(repeated, is_repeated, "left_semi").dropDuplicates(["key"])
    return firsts.join(repeated, is_repeated, "left_anti").union(once).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and their length brought up to date. Null and empty texts stay."""
    inner = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    masked = surrogates.replace_personal_data(docs.select("doc_id", "text", inner))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix takes them whose sources weigh 1, 2, 3 in turn, short fragments less often. Texts without words go."""
    liked = docs.withColumn(mixing.PREFERENCE, mixing.length_preference("text"))
    mixed = mixing.mix_sources(liked, mixing.rotating_weights(docs), preference=mixing.PREFERENCE)
    return mixing.repeat_documents(mixed).select(*(F.col(f"`{c}`") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    encoded = pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    return encoded.select("doc_id", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
