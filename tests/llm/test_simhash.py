"""Near copies by fingerprints against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.llm.simhash import fingerprint, near_copies


def plain_fingerprint(text, size):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def made_up(n=150, seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Über", "ÉTÉ", "A b"]
    texts = [None, "", " \t\n", "One", "one", "two words", "a b c", "A  b\tc "]
    for _ in range(n):
        text = rng.choices(words, k=rng.randint(3, 400))
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 3)):
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append("\n".join(text))
    return texts


@pytest.mark.parametrize("step", [1 << 20, 7])
def test_fingerprints_of_whole_texts(monkeypatch, step):
    monkeypatch.setattr(simhash, "BYTES_AT_ONCE", step)
    for text in made_up(30):
        assert fingerprint(text, 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize(("radius", "tile"), [(2, 1024), (5, 8)])
def test_components_equal_all_pairs(make_docs, monkeypatch, radius, tile):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    monkeypatch.setattr("quarry.llm.common.HOT_ROWS", 5)
    texts = made_up()
    texts += [texts[20]] * 30
    prints = [plain_fingerprint(t, 3) for t in texts]
    group = components(prints, radius)
    expected = [(i, f"{p:016x}", min(j for j, h in enumerate(group) if h == g)) for i, (p, g) in enumerate(zip(prints, group, strict=True))]
    docs = make_docs(list(enumerate(texts))).withColumn("fingerprint", F.lit("x")).withColumn("id", F.lit("y"))
    found = sorted(tuple(r) for r in near_copies(docs, words=3, radius=radius).collect())
    assert found == expected
    assert len({g for _, _, g in found}) < len(set(prints))


def test_missing_and_repeated_ids_and_empty_table(make_docs):
    text = " ".join(f"w{i}" for i in range(40))
    docs = make_docs([(None, text), (4, text), (4, "other words entirely here"), (None, "alone at last, no id")])
    assert sorted(((r.doc_id, r.component_id) for r in near_copies(docs).collect()), key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert near_copies(make_docs([])).collect() == []


def test_a_long_text(make_docs):
    text = "many words in a long text " * 100_000
    (row,) = near_copies(make_docs([(1, text)]), words=3).collect()
    assert int(row.fingerprint, 16) == fingerprint(text, 3) != 0
