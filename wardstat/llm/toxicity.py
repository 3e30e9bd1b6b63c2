"""Toxicity of whole documents: the highest score of any of their overlapping windows.

Labels say whether a document is toxic, not where. Training therefore alternates:
for each labelled document, take the window that the model finds most toxic, then
learn that it is toxic or clean as the document is. The first windows are those
whose words and parts of words occur most in toxic documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import logistic
from wardstat.llm.common import read
from wardstat.llm.ppm import folded, slices
from wardstat.llm.recurrent import GROUPS, STEMS, WORDS, WORD_SIZE, Adam, Vocabulary, Weights, gradients, new_weights, window_scores

#: Most documents of each label that the network learns from.
SAMPLE_PER_LABEL = 2500
WINDOW, STRIDE = 32, 12
EPOCHS, BATCH, RATE = 4, 128, 0.01
#: Bytes of text that one pass of the network takes.
PASS_BYTES = 8 << 20


class Windows(NamedTuple):
    """All windows of some texts: positions in `words`, and the text that each belongs to."""

    words: Vocabulary
    rows: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Windows":
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        split = [t.split() for t in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        tokens = np.fromiter((index[w] for words in split for w in words), np.int32, int(lengths.sum()))
        counts = np.where(lengths > 0, np.maximum(0, -(-(lengths - WINDOW) // STRIDE)) + 1, 0)
        text = np.repeat(np.arange(len(texts)), counts)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
        offsets = place[:, None] + np.arange(WINDOW)
        inside = offsets < lengths[text][:, None]
        at = (np.cumsum(lengths) - lengths)[text][:, None] + offsets
        rows = np.where(inside, tokens[np.where(inside, at, 0)], -1) if len(text) else np.zeros((0, WINDOW), np.int32)
        return cls(Vocabulary.of(list(index)), rows, text)

    def highest(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text with words, in order: its highest score and the window that has it."""
        order = np.lexsort((-scores, self.text))
        first = order[np.flatnonzero(np.r_[True, self.text[order][1:] != self.text[order][:-1]])] if len(order) else order
        return scores[first], first


class Model(NamedTuple):
    weights: Weights
    slope: float
    shift: float


def _lift(hashes: np.ndarray, in_toxic: np.ndarray, in_clean: np.ndarray, odds: float, size: int) -> np.ndarray:
    """How much more often each hash occurs in toxic texts than in clean ones, as a damped log ratio.

    One text of each kind is taken off, so that nothing is learnt from a text about itself.
    """
    toxic, clean = (np.maximum(0, np.bincount(hashes, n, size) - 1) for n in (in_toxic, in_clean))
    return np.log((toxic + 2) / (clean * odds + 2)).astype(np.float32)


def _first_weights(windows: Windows, toxic: np.ndarray) -> tuple[Weights, np.ndarray]:
    """New weights whose first word, stem and group inputs are the lifts, and a first score of every window by the same."""
    w, words = new_weights(), windows.words
    size = len(words.words)
    seen = np.unique((windows.text[:, None] * (size + 1) + windows.rows + 1).ravel())
    seen = seen[seen % (size + 1) > 0]
    of_toxic, word = toxic[seen // (size + 1)], seen % (size + 1) - 1
    texts = np.bincount(word, of_toxic, size), np.bincount(word, ~of_toxic, size)
    odds = toxic.mean() / max(1e-9, 1 - toxic.mean())
    w["words"][:, 0] = _lift(words.words, *texts, odds, WORDS)
    w["stems"][:, 0] = _lift(words.stems, *texts, odds, STEMS)
    counts = np.diff(np.r_[words.starts, len(words.groups)])
    w["groups"][:, 0] = _lift(words.groups, *(np.repeat(n, counts) for n in texts), odds, GROUPS)
    inputs = words.inputs(w)
    by_word = np.r_[np.maximum(0, inputs[:, 0]) + np.maximum(0, inputs[:, WORD_SIZE]), 0]
    return w, by_word[windows.rows].sum(axis=1)


def train(texts: list[bytes], toxic: np.ndarray, toxic_share: float, epochs: int = EPOCHS) -> Model:
    """Fit the network to texts that have words. `toxic_share` is that of the whole labelled corpus."""
    windows = Windows.of(texts)
    w, scores = _first_weights(windows, toxic)
    adam, rng = Adam(w, RATE), np.random.default_rng(1)
    clean = np.flatnonzero(~toxic[windows.text])
    for _ in range(epochs):
        chosen = np.r_[windows.highest(scores)[1], rng.choice(clean, min(len(clean), len(texts)), replace=False)]
        for _ in range(max(1, 2000 // max(1, len(chosen)))):  # few documents are gone through more often
            rng.shuffle(chosen)
            for at in range(0, len(chosen), BATCH):
                picked = chosen[at : at + BATCH]
                used, rows = np.unique(windows.rows[picked], return_inverse=True)
                padded = int(used[0] == -1)
                adam.step(gradients(_subset(windows.words, used[padded:]), rows.reshape(len(picked), -1) - padded, toxic[windows.text[picked]].astype(np.float32), w))
        scores = window_scores(windows.words, windows.rows, w)
    best = windows.highest(scores)[0]
    slope, shift = logistic.fit(best[:, None].astype(float), toxic.astype(float), ridge=0.1)
    odds = lambda share: np.log(share / (1 - share))
    return Model(w, float(slope), float(shift + odds(toxic_share) - odds(toxic.mean())))


def _subset(words: Vocabulary, which: np.ndarray) -> Vocabulary:
    counts = np.diff(np.r_[words.starts, len(words.groups)])[which]
    starts = np.cumsum(counts) - counts
    return Vocabulary(words.words[which], words.stems[which], words.groups[np.repeat(words.starts[which] - starts, counts) + np.arange(counts.sum())], starts)


def score_texts(model: Model, texts: list[bytes]) -> np.ndarray:
    """The probability that each whole text is toxic; 0 for texts without words."""
    scores = []
    for part in slices(texts, PASS_BYTES):
        windows = Windows.of(part)
        out = np.zeros(len(part))
        best, first = windows.highest(window_scores(windows.words, windows.rows, model.weights))
        out[windows.text[first]] = logistic.sigmoid(model.slope * best.astype(float) + model.shift)
        scores.append(out)
    return np.concatenate(scores) if scores else np.zeros(0)


def fit_model(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> Model | None:
    """Learn from `labels` (doc_id, label 0 or 1); None unless there are documents of both.

    At most `SAMPLE_PER_LABEL` documents of each label are used: those whose hashed
    ids are smallest. Null ids, null labels and texts without words aren't used.
    """
    labels = labels.toDF("labelled_id", "label").where("labelled_id is not null and label in (0, 1)").dropDuplicates(["labelled_id"])
    ids = docs.select(F.col(doc_id).alias("sample_id")).distinct().join(labels, F.col("sample_id") == F.col("labelled_id")).select("sample_id", "label")
    share = ids.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return None
    picked = [ids.where(F.col("label") == label).orderBy(F.xxhash64("sample_id", F.lit(3)), "sample_id").limit(SAMPLE_PER_LABEL) for label in (0, 1)]
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked[0].union(picked[1])), F.col("id") == F.col("sample_id"))
    rows = sample.select("id", "text", "label").toPandas().sort_values("id")
    texts, toxic = [folded(t) for t in rows["text"]], rows["label"].to_numpy() == 1
    full = np.array([bool(t.split()) for t in texts], bool)
    if not (toxic & full).any() or not (~toxic & full).any():
        return None
    return train([t for t, f in zip(texts, full) if f], toxic[full], share)


def toxicity(text: Column, model: Model | None, spark: SparkSession) -> Column:
    """The toxicity of a text column, 0 to 1. Null, empty and blank texts score 0, and so does everything without a model."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(sent.value, [folded(t) for t in texts]) if sent.value else np.zeros(len(texts)))

    return scored(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model that has seen no label of the fifth that is held out."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_model(docs, read(spark, root, "labels").where(~held_out).select("doc_id", "toxic"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
