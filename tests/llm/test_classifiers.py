from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import quality, toxicity
from quarry.llm.common import training_sample


def area_under_curve(rows, label) -> float:
    scores = np.array([r.score for r in rows])
    labels = np.array([r[label] for r in rows])
    ranks = scores.argsort().argsort() + 1
    n = labels.sum()
    return (ranks[labels == 1].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))


@pytest.mark.parametrize(
    "job,label,least", [(toxicity.document_toxicity, "toxic", 0.8), (quality.document_quality, "quality", 0.97)]
)
def test_held_out_ranking(spark, sf001, job, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = job(spark, sf001)
    assert scored.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    rows = scored.join(labels, "doc_id").filter(f"held_out and {label} is not null").collect()
    assert area_under_curve(rows, label) > least and all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows(make_docs, module, label):
    # made-up insults and shouting, labelled 1 and 0 in turn
    pairs = [(i, "you are a kind reader. " * 3 if i % 2 else "YOU UTTER FOOL!! " * 3) for i in range(60)]
    docs = make_docs([*pairs, (70, None), (71, ""), (72, "?!"), (None, "YOU UTTER FOOL!!"), (1, pairs[1][1])])
    labelled = docs.withColumn(label, F.when(F.col("doc_id") < 60, F.col("doc_id") % 2))
    rows = module.score(docs, module.train(labelled), ["doc_id"]).collect()
    assert len(rows) == 65 and all(0 <= r.score <= 1 for r in rows)
    assert {r.predicted for r in rows if r.doc_id in (1, 3)} == {1} and {r.predicted for r in rows if r.doc_id in (None, 2)} == {0}
    for nothing in (labelled.filter("false"), labelled.filter(f"{label} = 1")):
        assert len(module.score(docs, module.train(nothing), ["doc_id"]).collect()) == 65
    assert module.score(docs.filter("false"), module.train(labelled), ["doc_id"]).collect() == []


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_copies_do_not_fill_the_sample(make_docs, monkeypatch, module, label):
    monkeypatch.setattr(module, "SAMPLE_TEXTS", 100)
    # made-up insults and shouting, labelled 1 and 0; the text of least hash has more copies than the sample has rows
    pairs = [(i, f"you are a kind reader {i}. " * 3 if i % 2 else f"YOU UTTER FOOL {i}!! " * 3) for i in range(60)]
    first = make_docs(pairs).orderBy(F.xxhash64("text")).first()
    labelled = make_docs(pairs + [(first.doc_id, first.text)] * 150).withColumn(label, F.col("doc_id") % 2)
    rows = module.score(make_docs(pairs), module.train(labelled), ["doc_id"]).collect()
    assert all(r.predicted == r.doc_id % 2 for r in rows)


def test_sample_has_each_text_once_for_each_label(spark):
    rows = [(k % 2, f"text {k % 7}") for k in range(700)]
    labelled = spark.createDataFrame(rows, "label int, text string")

    def sample(table, n):
        return [(r.label, r.text) for r in training_sample(table, n, lambda batches: batches, "hash bigint, label int, text string").collect()]

    assert sorted(sample(labelled, 50)) == sorted(set(rows))
    assert sample(labelled, 5) == sample(labelled.repartition(5), 5)


def test_ratios_count_every_text(make_docs):
    # made-up texts; each class has its own words, and one word is in all
    texts = [f"both {'good' if k % 3 else 'awful'} words" for k in range(90)]
    labelled = make_docs(list(enumerate(texts))).select(F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0).alias("label"), "text")
    ratios = toxicity.log_count_ratios(labelled)
    expected = np.zeros((2, len(ratios)))
    for k, text in enumerate(texts):
        for feature in {int(f) for found in toxicity.features([text]) for f in found[0]}:
            expected[int(k % 3 == 0), feature] += 1
    n = np.array([[60], [30]])
    rates = (expected + toxicity.SMOOTHING * n / 90) / n
    assert np.allclose(ratios, np.log(rates[1] / rates[0]), atol=1e-5)


@pytest.mark.parametrize("job", [toxicity.document_toxicity, quality.document_quality])
def test_extra_columns_with_the_names_of_labels(make_docs, spark, tmp_path, job):
    pairs = [(i, "you are a kind reader. " * 3 if i % 2 else "YOU UTTER FOOL!! " * 3) for i in range(60)]  # made up
    docs = make_docs(pairs).withColumns({c: F.lit(5) for c in ("toxic", "quality", "label", "score", "held_out", "hash")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(60).select(F.col("id").alias("doc_id"), *((F.col("id") % 2).alias(c) for c in ("quality", "toxic")), F.lit("x").alias("text"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert all(r.predicted == r.doc_id % 2 for r in job(spark, str(tmp_path)).collect())


def test_attention_gradient():
    rng = np.random.default_rng(0)
    features, bounds, labels = rng.normal(size=(7, quality.N_FEATURES)), np.array([0, 3, 4, 7]), np.array([1.0, 0, 1])
    network = quality.Network(features)
    loss = lambda: -np.log(np.where(labels == 1, s := network.forward(features, bounds)["score"], 1 - s)).sum()
    slopes = network.gradient(features, bounds, lambda s: s - labels)
    for name, slope in slopes.items():
        at = tuple(0 for _ in slope.shape)
        network.p[name][at] += 1e-5
        up = loss()
        network.p[name][at] -= 2e-5
        down = loss()
        network.p[name][at] += 1e-5
        assert slope[at] == pytest.approx((up - down) / 2e-5, abs=1e-5), name


def test_long_text_scores_as_a_whole():
    text = "A calm line of words. " * 100_000 + "x"
    features, bounds = quality.passages(pa.array([text, None]))
    assert list(np.diff(bounds)) == [-(-len(text) // quality.PASSAGE_BYTES), 1] and np.isfinite(features).all()
