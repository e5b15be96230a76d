from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm import decontaminate
from quarry.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size=10):
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(size, len(p))
            for window in {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if p else ():
                for s in range(len(w) - n + 1):
                    if tuple(w[s : s + n]) == window:
                        hit |= set(range(s, s + n))
                        found |= {str(item)} if item is not None else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("limit", [200_000, 0])
def test_matches_brute_force(spark, make_docs, monkeypatch, limit):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", limit)
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(("Ab", "c", "dé", "e9", "f")) + rng.choice(" ,-") for _ in range(n))
    items = [(i, text(rng.randrange(8, 30))) for i in range(12)] + [(20, "c, f"), (20, "c, f"), (21, None), (22, "--"), (None, "e9 e9 e9")]
    docs = [(i, text(40) + " " + (rng.choice(items)[1] or "") + " " + text(5) if i % 2 else text(60)) for i in range(40) if i % 2 == 0 or i < 30]
    docs = [(i, t) for i, t in docs if t] + [(50, None), (51, ""), (52, "F"), (3, docs[3][1]), (3, "c f"), (None, "x c f")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = contamination(make_docs(docs), table)[0]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items)


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert contamination(make_docs([]), none)[0].collect() == []
    assert [r.contaminated for r in contamination(make_docs([(1, "a b")]), none)[0].collect()] == [False]
