"""Toxicity scores from a linear classifier over character n-grams.

A feature is a hashed character n-gram that occurs in a text. Its value is the naive Bayes log-count ratio: how much
likelier toxic training texts are to have it than others, smoothed towards 0 for rare n-grams. The
ratios count all training texts, added up by Spark; a logistic regression then learns a weight for each feature
from a bounded sample of them. A text's score needs one pass over its characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import held_out, join_counted, read_table, training_sample
from quarry.llm.language import letter_symbols, slices
from quarry.llm.wordhash import mix

LENGTHS = (4, 6)
FEATURE_BITS = 20  # the model is an array of this size, whatever the corpus
SMOOTHING = 20  # texts added to both classes in proportion to their sizes
SLICE = 1 << 14  # counts that are sent together
SAMPLE_TEXTS = 3_000  # different labelled texts, at most, that the regression learns from


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the hashed features at all places, and the numbers of their texts. Letters are
    lower-cased, everything else separates words."""
    joined = " ".join(["", *(t or "" for t in texts), ""])
    symbols = letter_symbols()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(np.arange(len(texts) + 1), [1, *(len(t or "") + 1 for t in texts)]) - 1
    keep = np.concatenate([[True], (symbols[1:] != 1) | (symbols[:-1] != 1)])
    symbols, text = symbols[keep], text[keep]
    for length in LENGTHS:
        if len(symbols) < length:
            continue
        total = np.zeros(len(symbols) - length + 1, np.uint64)
        for k in range(length):
            total = total * np.uint64(0x100000001B3) + symbols[k : k + len(total)]
        inside = text[length - 1 :]
        same = np.maximum(text[: len(total)], 0) == inside
        yield (mix(total + np.uint64(length)) >> np.uint64(64 - FEATURE_BITS))[same].astype(np.int64), inside[same]


def distinct(feature: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((text << FEATURE_BITS) | feature)
    return both & ((1 << FEATURE_BITS) - 1), both >> FEATURE_BITS


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """The ratio of every feature over all rows of ``(label, text)``.

    Tasks send their counts in slices, which are added up where they meet; the driver gets one number a feature and class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            labels, texts = np.array(batch.column(0).to_pylist(), int), batch.column(1).to_pylist()
            for at, part in slices(texts):
                for found in features(part):
                    feature, text = distinct(*found)
                    np.add.at(totals, (labels[at + text], feature), 1)
        parts = totals.reshape(-1, SLICE)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    counts = np.zeros((2 << FEATURE_BITS) // SLICE * SLICE, np.int64).reshape(-1, SLICE)
    for i, part in labelled.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).toLocalIterator():
        counts[i] = np.frombuffer(part, np.int64)
    counts = counts.reshape(2, -1)
    texts = np.ones((2, 1))
    for label, n in labelled.groupBy("label").count().collect():
        texts[label] = n
    rates = (counts + SMOOTHING * texts / texts.sum()) / texts
    return np.log(rates[1] / rates[0]).astype(np.float32)


class Classifier:
    """Weights of all features, ratios included, and the score of a text without any."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        last = np.zeros(1 << FEATURE_BITS, np.int32)  # where a text has a feature last: it counts there alone
        for at, part in slices(texts):
            for feature, text in features(part):
                bounds = np.searchsorted(text, np.arange(len(part) + 1))
                for i in np.flatnonzero(np.diff(bounds)):
                    own = feature[bounds[i] : bounds[i + 1]]
                    places = np.arange(len(own), dtype=np.int32)
                    last[own] = places
                    total[at + i] += self.weights[own[last[own] == places]].sum(dtype=float)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, labels: np.ndarray, steps: int = 150, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on a sparse matrix, by accelerated gradient descent. Both
    classes weigh the same in all, however rare one is."""
    share = labels.mean()
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    n, width = len(labels), int(column.max(initial=0)) + 1
    norm = np.bincount(row, value**2, n)
    rate = 4 / (np.quantile(norm, 0.99) * importance.max() + 1)
    weights, ahead = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(steps):
        margin = np.bincount(row, value * ahead[column], n) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        error *= importance
        slope = np.append(np.bincount(column, value * error[row], width), error.sum()) / n
        slope[:-1] += decay * ahead[:-1]
        new = ahead - rate * slope * np.append(np.ones(width), norm.mean() + 1)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Learn from the rows of ``docs`` whose label is 0 or 1. With one class or none, every text gets the share of
    toxic rows, or 0."""
    labelled = docs.select(F.col(label_col).cast("int").alias("label"), F.coalesce(text_col, F.lit("")).alias("text")).filter("label in (0, 1)")
    ratios = log_count_ratios(labelled)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[np.ndarray]] = [[] for _ in range(batch.num_rows)]
            for at, part in slices(batch.column("text").to_pylist()):
                for found in features(part):
                    feature, text = distinct(*found)
                    for i, own in enumerate(np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, len(part))))):
                        rows[at + i].append(own)
            packed = [b"".join(own.tobytes() for own in row) for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], ["hash", "label", "features"])

    sample = training_sample(labelled, SAMPLE_TEXTS, sparse, "hash bigint, label int, features binary").collect()
    labels = np.array([r.label for r in sample], float)
    if len(set(labels)) < 2:
        share = labels.mean() if len(labels) else 0.0
        return Classifier(np.zeros_like(ratios), 60.0 * share - 30)
    found = [np.frombuffer(r.features, np.int32) for r in sample]
    row, found = np.repeat(np.arange(len(labels), dtype=np.int32), [len(f) for f in found]), np.concatenate(found)
    seen = np.zeros(len(ratios), bool)
    seen[found] = True
    told, column = np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[found]
    weights = np.zeros_like(ratios)
    learned, bias = fit_logistic(row, column, ratios[found], labels)
    weights[told] = learned[: len(told)] * ratios[told]
    return Classifier(weights, bias)


def score(docs: DataFrame, model: Classifier, keep: list[str], threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``score`` and ``predicted`` (1 from ``threshold`` on). NULL counts as empty; a text
    without letters has the score of one without any feature."""
    judge = F.arrow_udf(lambda texts: pa.array(model.scores(texts.to_pylist()), pa.float64()), "double")
    scored = docs.select(*keep, judge(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return score(docs, train(join_counted(docs.filter("not held_out"), labels, "doc_id", "inner")), ["doc_id", "held_out"])
