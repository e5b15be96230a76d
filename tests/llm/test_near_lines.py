from __future__ import annotations

import random

from quarry.llm.near_lines import repeated_lines, within_one_edit


def expected(pairs, min_words):
    lines = []
    for doc, text in sorted({(d if d is not None else 1 << 62, t or "") for d, t in pairs}):
        at = 0
        for line in text.split("\n"):
            if line.split():
                lines.append((doc, at + len(line) - len(line.lstrip()), line.lower().split()))
            at += len(line) + 1
    out, kept = [], []
    for doc, start, words in lines:
        near = [b for b in kept if b == words or (min(len(words), len(b)) >= min_words and within_one_edit(words, b))]
        if near:
            out.append((doc if doc < 1 << 62 else None, start, int(words not in near)))
        else:
            kept.append(words)
    return sorted(out, key=repr)


def test_edit_distance_in_words():
    a = list("abcde")
    assert within_one_edit(a, a) and within_one_edit(a, list("abXde")) and within_one_edit(a, list("abde")) and within_one_edit(list("bcde"), a)
    assert within_one_edit(a, list("abcdeX")) and not within_one_edit(a, list("Xbcd")) and not within_one_edit(a, list("baXde"))


def test_matches_brute_force(make_docs):
    rng = random.Random(6)
    base = [[f"w{rng.randrange(30)}" for _ in range(rng.choice((1, 3, 4, 5, 6, 9, 17)))] for _ in range(15)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(2)] = [f"W{rng.randrange(30)}"] * rng.randrange(2)
        return rng.choice(("", "  ")) + " ".join(words)

    pairs = [(i, "\n".join(line() for _ in range(6))) for i in range(40)]
    pairs += [(50, None), (51, ""), (52, " \n\n "), (3, pairs[3][1]), (None, pairs[5][1]), (60, "ü é ö ä x"), (61, "\nü é ö ä y\n")]
    got = repeated_lines(make_docs(pairs), min_words=5)
    assert sorted(((r.doc_id, r.start, r.edits) for r in got.collect()), key=repr) == expected(pairs, 5)
    assert repeated_lines(make_docs([])).collect() == []


def test_lines_are_compared_only_with_lines_that_stay(make_docs):
    lines = ["a b c d e", "a b c d X", "a b c Y X", "a b c Y X", "a b Z Y X", "a b c d X"]
    got = {(r.doc_id, r.edits, r.kept_id) for r in repeated_lines(make_docs(enumerate(lines))).collect()}
    assert got == {(1, 1, 0), (3, 0, 2), (4, 1, 2), (5, 1, 0)}


def test_long_chain_of_edits(make_docs):
    words = [f"w{i}" for i in range(12)]
    lines = [" ".join(["X"] * i + words[i:]) for i in range(13)]
    got = sorted(r.doc_id for r in repeated_lines(make_docs(enumerate(lines))).collect())
    assert got == [1, 3, 5, 7, 9, 11]


def test_only_ascii_white_space_parts_words(make_docs):
    pairs = [(1, "the road is 10\u00a0km long"), (2, "the road is 12\u00a0m long"), (3, "the road is 12\u3000m Long")]
    got = {(r.doc_id, r.edits, r.kept_id) for r in repeated_lines(make_docs(pairs)).collect()}
    assert got == {(2, 1, 1), (3, 1, 1)}
