"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label: one bad passage can spoil a document that reads well
elsewhere. Every passage is encoded from what it is made of: its kinds of characters, its words by their hashes, and how far
they repeat. A gated attention layer weighs the passages, and the weighted mean of their encodings gives the score.
The network is small and learns from a bounded sample of labelled documents; scoring reads every
passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import held_out, join_counted, read_table, training_sample
from quarry.llm.wordhash import mix, placed_words, text_bytes

PASSAGE_BYTES = 800
BYTES_AT_ONCE = 1 << 20
SAMPLE_TEXTS = 6_000  # different labelled documents, at most, that the network learns from
WORD_KINDS = 128  # words are counted by their hash in so many kinds
HIDDEN = 24


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    kinds[ord("a") : ord("z") + 1] = 1
    kinds[ord("A") : ord("Z") + 1] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    kinds[0x80:] = 4
    for k, mark in enumerate(" \n\t!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", 5):
        kinds[ord(mark)] = k
    return kinds


KINDS = _byte_kinds()
N_KINDS = int(KINDS.max()) + 1
N_FEATURES = N_KINDS + WORD_KINDS + 5


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(features, bounds)``: the passages of text ``i`` are the rows ``bounds[i]`` to ``bounds[i + 1]``. Every text has one
    at least, so that NULL and empty texts have a score too."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    passage = bounds[text] + (np.arange(len(data)) - offsets[text]) // PASSAGE_BYTES
    kinds = np.bincount(passage * N_KINDS + KINDS[data], minlength=bounds[-1] * N_KINDS).reshape(-1, N_KINDS)
    size = np.maximum(kinds.sum(axis=1), 1)

    hashes, starts = placed_words(data, offsets)
    of = text[starts]
    same = np.concatenate([[False], of[1:] == of[:-1]])[: len(of)]
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(of)] & same

    def seen_before(values: np.ndarray) -> np.ndarray:
        first = np.unique(mix(values) ^ mix(of.astype(np.uint64) + np.uint64(7)), return_index=True)[1]
        out = np.ones(len(values), bool)
        out[first] = False
        return out

    pair = mix(hashes) + np.concatenate([hashes[1:], hashes[:1]])
    rows = passage[starts]
    words = np.bincount(rows, minlength=bounds[-1])
    share = [np.bincount(rows, flags, bounds[-1]) / np.maximum(words, 1) for flags in (again, seen_before(hashes), seen_before(pair))]
    kind = np.bincount(rows * WORD_KINDS + (hashes >> np.uint64(57)).astype(np.int64), minlength=bounds[-1] * WORD_KINDS)
    kind = np.sqrt(kind.reshape(-1, WORD_KINDS) / np.maximum(words, 1)[:, None])
    told = [kind, *share, size / np.maximum(words, 1) / 10, np.log1p(np.repeat(sizes, counts)) / 10]
    return np.column_stack([np.sqrt(kinds / size[:, None]), *told]).astype(np.float32), bounds


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about ``BYTES_AT_ONCE`` bytes."""
    ends, at = text_bytes(texts)[1], 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE)) - 1)
        yield texts[at:end]
        at = end


class Network:
    """Passage encoder, gated attention and the layer behind them."""

    def __init__(self, features: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.01
        shapes = {"encode": (N_FEATURES, HIDDEN), "encode0": (HIDDEN,), "tell": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN)}
        shapes |= {"attend": (HIDDEN,), "out": (HIDDEN,), "out0": (1,)}
        self.p = {k: rng.normal(0, s[0] ** -0.5, s) * (not k.endswith("0")) for k, s in shapes.items()}

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """All steps to ``score``, one for each document; ``weight`` is the attention that a passage gets."""
        p, bag = self.p, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["encode"] + p["encode0"])
        told, gate = np.tanh(h @ p["tell"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (told * gate) @ p["attend"]
        e = np.exp(e - np.maximum.reduceat(e, bounds[:-1])[bag])
        weight = e / np.add.reduceat(e, bounds[:-1])[bag]
        z = np.add.reduceat(weight[:, None] * h, bounds[:-1], axis=0)
        score = 1 / (1 + np.exp(-np.clip(z @ p["out"] + p["out0"], -30, 30)))
        return {"bag": bag, "x": x, "h": h, "told": told, "gate": gate, "weight": weight, "z": z, "score": score}

    def gradient(self, features: np.ndarray, bounds: np.ndarray, error_of) -> dict[str, np.ndarray]:
        """Gradient of the loss whose derivative by the last layer's sums is ``error_of(score)``."""
        p, f = self.p, self.forward(features, bounds)
        error = error_of(f["score"])
        dz = error[:, None] * p["out"]
        by_weight = (f["h"] * dz[f["bag"]]).sum(axis=1)
        mean = np.add.reduceat(f["weight"] * by_weight, bounds[:-1])[f["bag"]]
        de = (f["weight"] * (by_weight - mean))[:, None]
        dtold = de * p["attend"] * f["gate"] * (1 - f["told"] ** 2)
        dgate = de * p["attend"] * f["told"] * f["gate"] * (1 - f["gate"])
        dh = f["weight"][:, None] * dz[f["bag"]] + dtold @ p["tell"].T + dgate @ p["gate"].T
        dx = dh * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ dx, "encode0": dx.sum(axis=0), "tell": f["h"].T @ dtold, "gate": f["h"].T @ dgate,
            "attend": (de * f["told"] * f["gate"]).sum(axis=0), "out": f["z"].T @ error, "out0": error.sum(keepdims=True),
        }

    def fit(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 0.004) -> None:
        """Adam on batches of documents; both classes weigh the same in all."""
        rng, share, step = np.random.default_rng(1), labels.mean(), 0
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(labels))
            for chosen in np.split(order, range(batch, len(order), batch)):
                sizes = np.diff(bounds)[chosen]
                ends = np.cumsum(sizes)
                rows = np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends + sizes, sizes)
                slopes = self.gradient(features[rows], np.append(0, ends), lambda s: (s - labels[chosen]) * importance[chosen] / len(chosen))
                step += 1
                for k, slope in slopes.items():
                    slope = slope + 1e-4 * self.p[k]
                    m[k], v[k] = 0.9 * m[k] + 0.1 * slope, 0.999 * v[k] + 0.001 * slope**2
                    self.p[k] -= rate * (1 - epoch / epochs) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.forward(*passages(part))["score"] for part in parts(texts))])


def train(docs: DataFrame, text_col: str = "text", label_col: str = "quality") -> Network | None:
    """Learn from the rows of ``docs`` whose label is 0 or 1; None if they don't have both."""
    labelled = docs.select(F.col(label_col).cast("int").alias("label"), F.coalesce(text_col, F.lit("")).alias("text"))
    labelled = labelled.filter("label in (0, 1)")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in parts(batch.column("text")):
                features, bounds = passages(part)
                rows += [features[a:b].ravel() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.list_(pa.float32()))], ["hash", "label", "features"])

    sample = training_sample(labelled, SAMPLE_TEXTS, encode, "hash bigint, label int, features array<float>").toPandas()
    labels = sample["label"].to_numpy(float)
    if len(set(labels)) < 2:
        return None
    features = np.concatenate(sample["features"].tolist()).reshape(-1, N_FEATURES)
    bounds = np.concatenate([[0], np.cumsum(sample["features"].map(len) // N_FEATURES)])
    network = Network(features)
    network.fit(features, bounds, labels)
    return network


def score(docs: DataFrame, network: Network | None, keep: list[str], threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``score`` and ``predicted`` (1 from ``threshold`` on). NULL counts as empty, and empty texts
    are scored as one empty passage. Without a network every score is 0.5."""
    judge = F.arrow_udf(lambda texts: pa.array(network.scores(texts) if network else np.full(len(texts), 0.5)), "double")
    scored = docs.select(*keep, judge(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def labelled_training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents that may be learned from: two thirds of them, by id."""
    return join_counted(docs.filter(~held_out("doc_id", 3, 1)).select("doc_id", "text"), labels.select("doc_id", "quality"), "doc_id", "inner")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    network = train(labelled_training_rows(docs, read_table(spark, data_dir, "labels")))
    return score(docs.select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out")), network, ["doc_id", "held_out"])
