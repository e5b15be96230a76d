from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm.exact_dedup import MODULUS, combine, exact_duplicates, hash_bytes


def expected(pairs):
    norm = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in pairs]
    out = []
    for i, t in norm:
        group = [j for j, u in norm if u == t]
        ids = [j for j in group if j is not None]
        keep = min(ids) if ids else None
        out.append((i, keep, len(group), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_chunk_hashes_compose():
    data = random.Random(1).randbytes(1000)
    for cut in (0, 1, 400, 1000):
        parts = [data[:cut], data[cut:]]
        assert combine([(len(p), hash_bytes(p)) for p in parts]) == hash_bytes(data)
    assert hash_bytes(b"ab" + b"x" * 70) != hash_bytes(b"ba" + b"x" * 70) < MODULUS


# made-up texts: copies, white-space variants, long texts, a repeated row, nulls
ODD = [
    (5, "a  b\tc"), (2, "a b c"), (9, " a b c"), (3, None), (4, ""), (7, "\n \t"), (8, " "), (1, "ü𝄞 " * 50),
    (6, "ü𝄞\n" * 50), (10, "ü𝄞 " * 49 + "ü𝄟 "), (11, "x" * 300), (11, "x" * 300), (12, "x" * 299 + "y"), (None, "a b c"),
    (None, "only"), (13, "A b c"), (14, "\x00a"), (15, "a"),
]


def test_matches_brute_force(make_docs):
    got = exact_duplicates(make_docs(ODD), chunk_chars=40).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect()), key=repr) == expected(ODD)


@pytest.mark.parametrize("chunk", [7, 100])
def test_colliding_fingerprints_are_told_apart(make_docs, chunk):
    rng = random.Random(3)
    pairs = [(i, "".join(rng.choice("ab") for _ in range(rng.choice((5, 9))))) for i in range(120)]
    got = exact_duplicates(make_docs(pairs), chunk_chars=chunk, modulus=3)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(pairs)


def test_empty_table(make_docs):
    assert exact_duplicates(make_docs([])).collect() == []
