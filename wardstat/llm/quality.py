"""Document quality by co-training a text classifier and a metadata classifier.

The text view sees how a text is written: which kinds of characters follow each
other, how often words and lines repeat, how long words are. The metadata view
sees source, language and size. Both start from the labelled documents. In each
round, either view labels those of all unlabelled documents that it is sure of, and
the other view learns from them: Spark adds up their slopes and curvatures, and the
view takes one Newton step. In the end each view is calibrated on labelled documents set
aside, and their log-odds are added, counting the base rate once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import logistic
from wardstat.llm.common import read, stage

#: Labelled documents that the classifiers learn from, at most.
LABELLED_SAMPLE = 12_000
#: Tasks that add up sums before they go to the driver.
ADDING_TASKS = 8
ROUNDS = 4
SURE = 0.98
SOURCES, LANGUAGES = 64, 16

#: Kinds of bytes: other, lower, upper, digit, blank, line end, stop, comma, mark, bar, symbol, non-ASCII.
KINDS = 12
_KIND = np.zeros(256, np.uint8)
for _n, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:", b"!?", b"|", b"#$%&*+<=>@^_~", bytes(range(128, 256))), 1):
    _KIND[list(_bytes)] = _n


def text_view(text: str | None) -> np.ndarray:
    """Features of a whole text; all zero if it is null, empty or blank."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    out = np.zeros(KINDS * KINDS + 6)
    if not words:
        return out
    kinds = _KIND[np.frombuffer(data, np.uint8)].astype(np.int16)
    if len(kinds) > 1:
        follows = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
        out[: KINDS * KINDS] = np.sqrt(follows / (len(kinds) - 1))
    lines = [line for line in data.split(b"\n") if line.strip()]
    out[-6:] = (
        1,
        np.log1p(len(words)) / 5,
        len(set(words)) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        min(len(data) / len(words), 40) / 10,
    )
    return out


def metadata_view(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    out = np.zeros(SOURCES + LANGUAGES + 2)
    out[zlib.crc32((source or "").encode()) % SOURCES] = 1
    out[SOURCES + zlib.crc32((lang or "").encode()) % LANGUAGES] = 1
    known = n_chars is not None and np.isfinite(n_chars) and n_chars >= 0
    out[-2:] = (np.log1p(n_chars) / 10 if known else 0), float(known)
    return out


class View(NamedTuple):
    """A fitted view: centre and scale of its features, weights, and the line that calibrates its log-odds."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * logistic.margin((x - self.centre) / self.scale, self.weights) + self.shift


class Classifier(NamedTuple):
    text: View
    metadata: View
    base: float

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return logistic.sigmoid(self.text.log_odds(text) + self.metadata.log_odds(metadata) - self.base)


def fit_view(x: np.ndarray, y: np.ndarray) -> View:
    centre, scale = x.mean(axis=0), x.std(axis=0) + 0.02
    return View(centre, scale, logistic.fit((x - centre) / scale, y))


def calibrated(view: View, x: np.ndarray, y: np.ndarray) -> View:
    shift, slope = logistic.fit(view.log_odds(x)[:, None], y, ridge=1e-3)[::-1]
    return view._replace(slope=max(0.0, slope), shift=shift) if slope > 0 else view._replace(slope=0.0, shift=float(_base(y)))


def _base(y: np.ndarray) -> float:
    return float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))


class Sums(NamedTuple):
    """What a view needs to know of documents to take a Newton step: their number, slope and curvature."""

    n: float
    slope: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, view: View, x: np.ndarray, y: np.ndarray) -> Sums:
        x = logistic.with_constant((x - view.centre) / view.scale)
        p = logistic.sigmoid(x @ view.weights)
        return cls(len(y), x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x)

    def plus(self, other: Sums, weight: float = 1.0) -> Sums:
        return Sums(*(a + weight * b for a, b in zip(self, other)))


def exchanged(teacher: View, pupil: View, seen: np.ndarray, learnt: np.ndarray) -> Sums:
    """Sums for `pupil` over the documents whose label `teacher` is sure of, from either one's features."""
    p = logistic.sigmoid(teacher.log_odds(seen))
    sure = (p >= SURE) | (p <= 1 - SURE)
    return Sums.of(pupil, learnt[sure], (p[sure] > 0.5).astype(float))


def stepped(view: View, labelled: Sums, passed_on: Sums, ridge: float = 1.0) -> View:
    """One Newton step. All labels passed on weigh at most as much as the given ones, however large the corpus."""
    both = labelled.plus(passed_on, min(1.0, labelled.n / max(passed_on.n, 1)))
    penalty = np.append(np.full(len(view.weights) - 1, ridge), 1e-6)
    return view._replace(weights=view.weights - np.linalg.solve(both.curvature + np.diag(penalty + 1e-6), both.slope + penalty * view.weights))


def co_train(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, exchange: Callable[[list[View]], list[Sums]], rounds: int = ROUNDS) -> Classifier:
    """Fit both views on the labelled documents but each fifth, exchange sure labels, calibrate on the fifths left out.

    `exchange` gives what the text view, then the metadata view, learns from the
    other over all unlabelled documents. With fewer than 50 labels none are left out,
    and the views are calibrated on the documents they learned from.
    """
    aside = np.arange(len(y)) % 5 == 4 if len(y) >= 50 else np.zeros(len(y), bool)
    check = aside if aside.any() else ~aside
    fitted = [fit_view(x[~aside], y[~aside]) for x in views]
    for _ in range(rounds):
        passed_on = exchange([calibrated(v, x[check], y[check]) for v, x in zip(fitted, views)])
        if not any(s.n for s in passed_on):
            break
        fitted = [stepped(v, Sums.of(v, x[~aside], y[~aside]), s) for v, x, s in zip(fitted, views, passed_on)]
    text, metadata = (calibrated(v, x[check], y[check]) for v, x in zip(fitted, views))
    return Classifier(text, metadata, _base(y[check]))


def _features(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_view(t) for t in rows["text"]]).reshape(len(rows), -1)
    metadata = np.array([metadata_view(*m) for m in zip(rows["source"], rows["lang"], rows["n_chars"])]).reshape(len(rows), -1)
    return text, metadata


def _named(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    kinds = {"text": "string", "source": "string", "lang": "string", "n_chars": "double"}
    return docs.select(F.col(names.get("doc_id", "doc_id")).alias("doc_id"), *(F.col(names.get(k, k)).cast(t).alias(k) for k, t in kinds.items()))


def _stored(features: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in features.astype("<f2")]


def _restored(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f2").reshape(len(column), -1).astype(np.float64)


def _exchange_over(unlabelled: DataFrame, views: list[View]) -> list[Sums]:
    """Both views' sums over `unlabelled` (text, metadata: stored features), added up by tasks before they reach the driver."""

    def as_rows(sums: list[Sums]) -> pd.DataFrame:
        return pd.DataFrame({"pupil": [0, 1], "n": [float(s.n) for s in sums], "slope": [s.slope for s in sums], "curvature": [s.curvature.ravel() for s in sums]})

    def no_sums() -> list[Sums]:
        return [Sums(0, np.zeros(len(v.weights)), np.zeros((len(v.weights), len(v.weights)))) for v in views]

    def added(total: list[Sums], rows: pd.DataFrame) -> list[Sums]:
        for row in rows.itertuples(index=False):
            total[row.pupil] = total[row.pupil].plus(Sums(row.n, row.slope, row.curvature.reshape(len(row.slope), -1)))
        return total

    def add_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = no_sums()
        for rows in batches:
            x = _restored(rows["text"]), _restored(rows["metadata"])
            total = [total[pupil].plus(exchanged(views[1 - pupil], views[pupil], x[1 - pupil], x[pupil])) for pupil in (0, 1)]
        yield as_rows(total)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = no_sums()
        for rows in batches:
            total = added(total, rows)
        yield as_rows(total)

    schema = "pupil int, n double, slope array<double>, curvature array<double>"
    parts = unlabelled.mapInPandas(add_documents, schema).repartition(ADDING_TASKS).mapInPandas(add_up, schema)
    return added(no_sums(), parts.toArrow().to_pandas())


def fit_classifier(docs: DataFrame, labels: DataFrame, names: dict[str, str] | None = None) -> Classifier | None:
    """Learn from `labels` (doc_id, label 0 or 1) and documents without one; None if a class has no example.

    At most `LABELLED_SAMPLE` labelled documents are used, those whose hashed ids are
    smallest, so the choice doesn't depend on order or partitioning. Every document
    without a label takes part in the exchange, null ids included. Null labels count as none.
    """
    docs = _named(docs, names or {})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text, metadata = _features(rows)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text": _stored(text), "metadata": _stored(metadata)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    features = stage(docs.mapInPandas(measure, f"doc_id {id_type}, text binary, metadata binary"), "quality-features")
    labels = labels.toDF("labelled_id", "label").where("labelled_id is not null and label is not null").dropDuplicates(["labelled_id"])
    has_label = F.col("doc_id") == F.col("labelled_id")
    order = F.xxhash64("doc_id", F.lit(7))
    sample = features.join(labels, has_label).orderBy(order, "text").limit(LABELLED_SAMPLE).select(F.col("label").cast("double"), "text", "metadata").toArrow().to_pandas()
    y = sample["label"].to_numpy()
    if not len(y) or y.min() == y.max():
        return None
    unlabelled = features.join(labels, has_label, "left_anti").select("text", "metadata")
    return co_train((_restored(sample["text"]), _restored(sample["metadata"])), y, lambda views: _exchange_over(unlabelled, views))


def score_quality(docs: DataFrame, model: Classifier | None, names: dict[str, str] | None = None) -> DataFrame:
    """All columns of `docs` in a struct `doc`, with the probability `score` that it is of good quality.

    Null, empty and blank texts score 0. Without a model every other text scores 1.
    `names` maps doc_id, text, source, lang and n_chars to the table's own column names.
    """
    names = names or {}

    @F.pandas_udf("double")
    def scored(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            rows = pd.DataFrame(dict(zip(("text", "source", "lang", "n_chars"), columns)))
            text, metadata = _features(rows)
            p = np.ones(len(rows)) if model is None else model.score(text, metadata)
            yield pd.Series(np.where(text[:, -6] > 0, p, 0.0))

    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    fields = [F.col("doc")[names.get(n, n)].cast("double" if n == "n_chars" else "string") for n in ("text", "source", "lang", "n_chars")]
    return docs.select(doc).withColumn("score", scored(*fields))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is kept: those scoring at least 0.5."""
    docs = read(spark, root, "documents")
    model = fit_classifier(docs, read(spark, root, "labels").select("doc_id", "quality"))
    scored = score_quality(docs, model)
    return scored.select(F.col("doc.doc_id").alias("doc_id"), "score", (F.col("score") >= 0.5).alias("keep"))
