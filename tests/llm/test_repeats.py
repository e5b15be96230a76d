from __future__ import annotations

import random
import re
import string

from quarry.llm.repeats import repeated_passages, without_passages


LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(pairs, min_words):
    found = []
    for doc, text in sorted({(d if d is not None else 1 << 62, t or "") for d, t in pairs}):
        for k, m in enumerate(re.finditer(r"[^\W_](?:[^.!?\n]*)", text)):
            words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", m[0].translate(LOWER)))
            found.append((doc, k, m.start(), words))
    first, runs = {}, {}
    for doc, k, start, words in found:
        if first.setdefault(words, (doc, start)) != (doc, start):
            run = runs.get(doc, [])
            if run and run[-1]["next"] == k:
                run[-1]["n"], run[-1]["next"] = run[-1]["n"] + len(words), k + 1
            else:
                run.append({"start": start, "n": len(words), "next": k + 1})
            runs[doc] = run
    return sorted((d if d < 1 << 62 else None, r["start"], r["n"]) for d, run in runs.items() for r in run if r["n"] >= min_words)


def test_matches_brute_force(make_docs):
    rng = random.Random(8)
    sentence = lambda: " ".join(rng.choice(("the", "old", "Ünit", "x9", "runs")) for _ in range(rng.randrange(1, 7))) + rng.choice((". ", "!\n", "\n"))
    pool = [sentence() for _ in range(40)]
    pairs = [(i, "".join(rng.choice(pool) if rng.random() < 0.4 else sentence() for _ in range(20))) for i in range(30)]
    pairs += [(40, pairs[3][1]), (40, pairs[3][1]), (41, None), (42, ""), (43, "\n.!"), (44, pairs[3][1].upper())]
    got = repeated_passages(make_docs(pairs), min_words=6)
    assert sorted((r.doc_id, r.start, r.n_words) for r in got.collect()) == expected(pairs, 6)


def test_passages_are_cut_out(make_docs):
    text = "Alpha beta gamma delta. "
    docs = make_docs([(1, f"Own. {text}End"), (2, f"é start. {text}Tail."), (3, None), (None, text)])
    passages = repeated_passages(docs, min_words=4)
    assert {(r.doc_id, tuple(r.kept_in)) for r in passages.collect()} == {(2, (1,)), (None, (1,))}
    cut = without_passages(docs, passages)
    assert cut.columns == docs.columns
    assert {(r.doc_id, r.text) for r in cut.collect()} == {(1, f"Own. {text}End"), (2, "é start. Tail."), (3, None), (None, "")}
    assert repeated_passages(make_docs([])).collect() == []


def test_texts_with_one_id_or_none_are_cut_by_themselves(make_docs):
    shared = "Alpha beta gamma delta epsilon. "
    alone = "Second text that nobody else has at all, kept whole."
    docs = make_docs([(1, shared), (5, f"{shared}Tail."), (5, alone), (None, f"{shared}x"), (None, f"{shared}y")])
    cut = without_passages(docs, repeated_passages(docs, min_words=4))
    assert sorted(r.text for r in cut.collect()) == sorted([shared, "Tail.", alone, "x", "y"])
