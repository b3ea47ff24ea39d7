"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength that is linear in
features of its text, and says how likely one document is preferred to
another from the difference of their strengths. It is fitted by logistic loss
on feature differences of pairs (a good and a poor document). Quantiles of
the strengths then set the threshold between documents to keep and to reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from venuelake.llm.words import shingle_hashes, text_buffer, word_hashes

#: Most labelled documents of each label that a model is fitted on.
SAMPLE_PER_LABEL = 8000

#: Preference pairs that each sampled document takes part in, on average.
PAIRS_PER_DOCUMENT = 8

#: Score at the threshold between rejected and kept documents.
KEEP_FROM = 0.3

_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,",
    "space": b" \t\r\x0b\x0c",
    "line": b"\n",
    "other_letter": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = np.full(256, len(_CLASSES), dtype=np.uint8)
for _k, _members in enumerate(_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _k
N_FEATURES = len(_CLASSES) + 1 + 6


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text: kinds of characters, word lengths and repetition.

    All are shares, ratios or logarithms of whole-text counts; an empty text
    has zeros throughout.
    """
    data, offsets = text_buffer(column)
    out = np.zeros((len(column), N_FEATURES))
    for first, last, hashes, bounds in word_hashes(column):
        piece = _CLASS_OF_BYTE[data[offsets[first] : offsets[last]]]
        edges = offsets[first : last + 1] - offsets[first]
        for k in range(last - first):
            own = piece[edges[k] : edges[k + 1]]
            if not len(own):
                continue
            counts = np.bincount(own, minlength=len(_CLASSES) + 1)
            words = hashes[bounds[k] : bounds[k + 1]]
            n = max(len(words), 1)
            distinct, repeats = np.unique(words, return_counts=True)
            pairs = np.unique(shingle_hashes(words, 2))
            spaces = counts[4] + counts[5]
            out[first + k] = [
                *(counts / len(own)),
                np.log1p(n) / 10,
                len(distinct) / n,
                len(pairs) / n,
                repeats.max(initial=0) / n,
                np.log1p((len(own) - spaces) / n),
                len(distinct) / n * np.log1p(n) / 10,
            ]
    return out


@dataclass(frozen=True)
class PreferenceModel:
    """Strength ``features @ weights + offset``, scaled so that 0 is the threshold."""

    weights: np.ndarray
    offset: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``KEEP_FROM`` exactly at the threshold."""
        strength = features @ self.weights + self.offset + np.log(KEEP_FROM / (1 - KEEP_FROM))
        return 1 / (1 + np.exp(-np.clip(strength, -500, 500)))


def fit_preferences(good: np.ndarray, poor: np.ndarray, ridge: float = 1e-5) -> PreferenceModel:
    """Fit by Newton's method on pairs; quantiles of both groups set the threshold.

    The threshold lies halfway between the strengths that 99 % of the poor
    documents stay below and 99 % of the good ones stay above. Without
    examples of both kinds every document gets the threshold's score.
    """
    width = good.shape[1]
    if not len(good) or not len(poor):
        return PreferenceModel(np.zeros(width), 0.0)
    spread = np.concatenate([good, poor]).std(axis=0)
    scale = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0.0)
    pairs = PAIRS_PER_DOCUMENT * max(len(good), len(poor))
    draw = np.random.default_rng(7)
    differences = (good[draw.integers(len(good), size=pairs)] - poor[draw.integers(len(poor), size=pairs)]) * scale
    weights = np.zeros(width)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -500, 500)))
        slope = differences.T @ (chance - 1) / pairs + ridge * weights
        bend = (differences.T * (chance * (1 - chance))) @ differences / pairs + ridge * np.eye(width)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    weights *= scale
    low, high = np.quantile(poor @ weights, 0.99), np.quantile(good @ weights, 0.01)
    return PreferenceModel(weights, float(-(low + high) / 2))


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> PreferenceModel:
    """Fit on at most ``per_label`` documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, else ignored);
    ids labelled both ways are ignored.
    """
    clear = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most")
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [clear.where(F.col("quality") == k).orderBy(*order).limit(per_label) for k in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).select("doc_id", "quality"))  # 2 * per_label rows at most
    kind = "quality int, features array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), rows], ["quality", "features"])

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("quality", "text").mapInArrow(measure, kind)
    table = rows.orderBy("quality", "features").toPandas()  # in an order of its own, so that reruns agree
    features = np.array(table["features"].tolist()).reshape(-1, N_FEATURES)
    quality = table["quality"].to_numpy()
    return fit_preferences(features[quality == 1], features[quality == 0])


def score_quality(docs: DataFrame, model: PreferenceModel, keep_rows: bool = False) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, judged by its whole text alone.

    Null and empty texts count as texts without any features. With
    ``keep_rows``, all columns of ``docs`` stay; a column ``score`` among them
    is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "score")] if keep_rows else ["doc_id"]
    kept = docs.select("text", *others)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns if keep_rows else batch.columns[1:]
            scores = pa.array(model.scores(text_features(batch.column(0))))
            yield pa.RecordBatch.from_arrays([*columns, scores], [*names, "score"])

    schema = kept.schema if keep_rows else kept.drop("text").schema
    names = schema.names
    return kept.mapInArrow(score, StructType([*schema.fields, StructField("score", DoubleType())]))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0 to ``folds - 1``, by a checksum of its id; null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
