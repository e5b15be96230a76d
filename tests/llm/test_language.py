from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import language
from quarry.llm.language import ORDER, Models, document_languages, gram_counts, grams, identify, train


def test_models_match_a_plain_kneser_ney(make_docs):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abcd  ") for _ in range(40)) for _ in range(30)]
    models = Models.fit(gram_counts(make_docs(list(enumerate(texts)))).toPandas())

    counts = Counter()
    for text in texts:
        line = "^" * (ORDER - 1) + " ".join(text.split()) + " "
        counts.update(line[i : i + ORDER] for i in range(len(line) - ORDER + 1))
    levels = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])

    def probability(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        level = levels[len(gram)]
        n1, n2 = (max(1, sum(v == n for v in level.values())) for n in (1, 2))
        d = n1 / (n1 + 2 * n2)
        after = [v for g, v in level.items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        return max(level[gram] - d, 0) / sum(after) + d * len(after) / sum(after) * probability(gram[1:])

    for text in ["ab cd", "dddd a", "aaaaaa bb"]:
        line = "^" * (ORDER - 1) + text + " "
        plain = [np.log(probability(line[i : i + ORDER])) for i in range(len(line) - ORDER + 1)]
        assert models.log_probabilities(grams([text])[0])[:, 0] == pytest.approx(plain, rel=1e-4)
    total = defaultdict(float)
    for context, last in itertools.product(("^^^", "abc", "d a"), "abcd "):
        total[context] += probability(context + last)
    assert all(t < 1 + 1e-9 for t in total.values())


def test_odd_rows(make_docs):
    docs = make_docs([(1, "the cat"), (1, "the cat"), (2, None), (3, ""), (4, "123 !!"), (None, "THE CAT"), (5, "𝔘𝔫 日本")])
    got = {(r.doc_id, r.lang_pred, r.accepted) for r in identify(docs, train(docs), ["doc_id"]).collect()}
    assert {g[:2] for g in got} == {(1, "en"), (2, "und"), (3, "und"), (4, "und"), (None, "en"), (5, "en")}
    empty = make_docs([])
    assert train(empty) is None and identify(empty, None, ["doc_id"]).collect() == []
    assert [r.lang_pred for r in identify(make_docs([(1, "a")]), None, ["doc_id"]).collect()] == ["und"]


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "documents.parquet")), "doc_id")
    rows = got.filter("held_out and lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def made_up_texts(rng, letters, n):
    return ["".join(rng.choice(letters) for _ in range(30)) for _ in range(n)]


def test_models_of_any_size_count_every_gram(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, t, lang) for lang, letters, n in (("aa", "abcde ", 60), ("bb", "cdefg ", 40), ("cc", "日本語中文 ", 3)) for i, t in enumerate(made_up_texts(rng, letters, n))]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12", None), (902, "xyz", None)], "doc_id bigint, text string, lang string").repartition(3)

    def found():
        return sorted(identify(docs, train(docs), ["doc_id", "lang"]).collect(), key=repr)

    whole = found()
    monkeypatch.setattr(language, "MODEL_GRAMS", 20)
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 500)
    got = found()
    assert [r[:3] + r[5:] for r in got] == [r[:3] + r[5:] for r in whole]
    assert [r.entropy for r in got] == [r.entropy and pytest.approx(r.entropy, rel=1e-4) for r in whole]
    assert {r.lang_pred for r in got if r.lang == "cc"} == {"cc"}


def test_all_texts_set_the_limit_of_acceptance(spark):
    rng = random.Random(3)
    rows = [("aaaa aaaa", "aa")] * 4100 + [(t, "bb") for t in made_up_texts(rng, "bcdefghijklmnop ", 300)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    got = identify(docs, train(docs), ["lang"]).filter("lang = 'bb'")
    assert got.filter("accepted").count() > 290
