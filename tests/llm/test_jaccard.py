from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import jaccard
from quarry.llm.components import components
from quarry.llm.jaccard import similar_groups


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(pairs, n, percent):
    sets = [shingles(t, n) for _, t in pairs]
    root = list(range(len(pairs)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, j in itertools.combinations(range(len(pairs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(pairs):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((d, len(sets[i]), least.get(find(i))) for i, (d, _) in enumerate(pairs)), key=repr)


def made_up_family(rng, size, edits, words=60):
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
        out.append(" ".join(copy[: len(copy) - rng.randrange(3)]))
    return out


@pytest.mark.parametrize("n,percent,tile", [(3, 90, 512), (3, 90, 16), (5, 80, 512)])
def test_matches_brute_force(make_docs, monkeypatch, n, percent, tile):
    monkeypatch.setattr(jaccard, "TILE_ROWS", tile)
    rng = random.Random(n)
    texts = [t for k in (2, 5, 40) for t in made_up_family(rng, k, 3, words=rng.choice((12, 60, 200)))]
    texts += ["", None, " \n", "one", "One", "two words", "two\twords", "ü x ü", "Ü x ü", "a b c d " * 40, "a b c d " * 41]
    pairs = list(enumerate(texts)) + [(3, texts[3]), (None, texts[0]), (None, "alone here now")]
    rng.shuffle(pairs)
    got = similar_groups(make_docs(pairs), words=n, percent=percent)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(pairs, n, percent)


def test_long_path_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_empty_table(make_docs):
    assert similar_groups(make_docs([])).collect() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_rare_shingle(percent):
    rng = np.random.default_rng(3)
    levels = rng.integers(1, 9, jaccard.CELLS, dtype=np.uint8)
    for size in (1, 3, 10, 40, 300, 20_000):
        for _ in range(20 if size < 1000 else 2):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            differ = size * (100 - percent) // (100 + percent)  # replaced on either side
            b = np.unique(np.concatenate([a[rng.permutation(size)[differ:]], rng.integers(0, 1 << 63, differ, dtype=np.uint64)]))
            keys = jaccard.rare_shingles(a, levels, percent), jaccard.rare_shingles(b, levels, percent)
            assert len(np.intersect1d(*keys)) and len(keys[0]) <= size * (100 - percent) / 100 + 1


def test_shared_passage_does_not_bring_documents_together(make_docs):
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(30)) + " " + passage for _ in range(60)]
    levels = jaccard.shingle_counts(make_docs(list(enumerate(texts))), 5)
    keys = np.concatenate([jaccard.rare_shingles(shingles, levels, 80) for shingles in jaccard.shingle_sets(pa.array(texts), 5)])
    assert len(np.unique(keys)) == len(keys)


def test_rows_that_repeat_an_id_are_compared_by_their_own_texts(make_docs):
    rng = random.Random(8)
    families = [made_up_family(rng, 2, 1) for _ in range(30)]
    pairs = [(5, first) for first, _ in families] + [(10 + k, second) for k, (_, second) in enumerate(families)]
    got = similar_groups(make_docs(pairs), words=3, percent=80)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(pairs, 3, 80)


@pytest.mark.parametrize("most,batch_rows", [(1000, 1000), (1000, 7), (10, 7), (10, 64)])
def test_only_near_copies_of_a_key_are_brought_together(monkeypatch, most, batch_rows):
    monkeypatch.setattr(jaccard, "MOST_COMPARED", most)
    rng = random.Random(11)
    texts = [t for _ in range(12) for t in [*made_up_family(rng, 3, 1), *made_up_family(rng, 1, 0)]]
    sets = list(jaccard.shingle_sets(pa.array(texts), 3))
    rows = [(key, len(s), i, jaccard.sketch(s)) for key in (-5, 2, 9) for i, s in enumerate(sets) if key == 2 or i % 16 < 4]
    rows.sort(key=lambda r: r[:2])
    table = pa.table(dict(zip(("key", "n_shingles", "set_id", "sketch"), map(list, zip(*rows)))))
    links = [(a, b) for found in jaccard.near_sets(iter(table.to_batches(batch_rows)), 80) for a, b in zip(*found.to_pydict().values())]
    label = list(range(len(sets)))
    for a, b in links:
        label = [label[a] if x == label[b] else x for x in label]
    for i, j in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[i], sets[j]))
        if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            assert label[i] == label[j]
        elif most == 1000 and i // 4 != j // 4:
            assert label[i] != label[j]
