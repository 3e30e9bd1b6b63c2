"""Each stage of the corpus pipeline on odd rows: nulls, empty texts, repeated rows and ids, clashing columns, no rows. All texts and addresses are invented."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy_id string, replaced string, label int, size int"
WORDS = "harbour boats carry timber across quiet water before winter storms close every northern passage again".split()


def text_of(rng, n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [text_of(rng, 40) for _ in range(30)] + [None, "", "  \n"]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (900, texts[1], "en", "a", 1), (2, text_of(rng, 50), "en", "a", 1)]
    rows += [(None, text_of(rng, 45), None, None, None), (None, text_of(rng, 55), None, None, None), (None, texts[3], "en", "b", 1)]
    rows.append((901, "Write to jan.vermeer@example.org about the timber.", "en", "a", 0))
    return spark.createDataFrame([(*r, "c", "r", 7, 9) for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def labels_only(spark, tmp_path_factory):
    """A folder whose labels mark one document of either quality."""
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(0, 1, 0), (1, 0, 0), (None, 1, 0), (2, None, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_a_stage_takes_odd_rows_and_none(spark, docs, labels_only, name, stage):
    done = stage(spark, docs, labels_only)
    assert stage(spark, docs.limit(0), labels_only).count() == 0
    assert done.count() > 0
    if name != "token_ids":
        assert done.columns == docs.columns
        assert [f.dataType for f in done.schema] == [f.dataType for f in docs.schema]


def test_near_copies_leave_one_row_of_each_text(spark, docs, labels_only):
    kept = pipeline.drop_near_copies(spark, docs, labels_only)
    full = kept.where("trim(text) <> '' and text not like '%\\n%'")
    assert full.count() == full.select("text").distinct().count() == docs.where("length(text) > 5").select("text").distinct().count()
    assert kept.where("doc_id = 2").count() == 2, "two texts that share an id are two documents"
    assert kept.where("doc_id is null").count() == 2, "a copy without an id goes, other texts without one stay"
    assert kept.where("doc_id = 900").isEmpty()


def test_masking_keeps_other_columns(spark, docs, labels_only):
    masked = pipeline.mask_personal_data(spark, docs, labels_only)
    row = masked.where("doc_id = 901").first()
    assert "vermeer" not in row["text"] and row["n_chars"] == len(row["text"]) and row["replaced"] == "r"
    same = masked.where("doc_id <> 901").select("doc_id", "text").exceptAll(docs.where("doc_id <> 901").select("doc_id", "text"))
    assert same.isEmpty()


def test_mix_takes_fragments_less_often(spark):
    """Half of the documents of a source have a fifth of the words that count fully; the other source is small."""
    rows = [(i, "word " * (6 if i % 2 else 60), "en", "a", 1) for i in range(4000)] + [(9000 + i, "word " * 60, "en", "b", 1) for i in range(900)]
    table = spark.createDataFrame([(*r, "c", "r", 7, 9) for r in rows], COLUMNS)
    taken = pipeline.mix(spark, table, "").where("source = 'a'").groupBy((F.col("doc_id") % 2).alias("odd")).count()
    short, full = (dict(map(tuple, taken.collect()))[k] for k in (1, 0))
    assert short / full == pytest.approx(0.2, abs=0.03)
