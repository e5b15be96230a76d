"""The prefix trie against one built from whole texts. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from quarry.llm import prefix_trie
from quarry.llm.prefix_trie import conversation_trie, numbered_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, note string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows):
    own = {}
    for c, turn, role, text, _ in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        whole = own.get(c - c % 20, [])[:h] + turns[h:]
        for d in range(len(whole) + 1):
            members.setdefault(tuple(whole[:d]), []).append((c, d == len(whole)))
    out = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(str(c) for c, end in sorted(found) if end)
        out.append((
            min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found), len(children),
            sum(not any(m[: len(n)] == n and len(m) > len(n) for m in below) for n in below),
            sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up(seed=1, n=90):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(200), n):
        for turn in range(rng.randint(1, 6)):
            # few different turns, so that conversations share their starts
            rows.append((c, turn, rng.choice(["user", None]), rng.choice(["hi there", "a b\tc", "", None]), "x"))
    rows += [(7, None, "user", "first of all", "x"), (7, 3, "user", "again", "x"), (7, 3, "user", "again", "x"), (None, 0, "user", "nobody's", "x")]
    return rows


@pytest.fixture()
def trie(spark, tmp_path):
    def run(rows, partitions=4):
        spark.createDataFrame(rows, SCHEMA).repartition(partitions).write.mode("overwrite").parquet(f"{tmp_path}/conversations.parquet")
        return sorted((tuple(r) for r in conversation_trie(spark, str(tmp_path)).select(COLUMNS).collect()), key=str)

    return run


def test_equals_a_trie_of_whole_texts(trie):
    rows = made_up()
    assert trie(rows) == brute_force(rows)


def test_hot_start_long_conversation_and_empty_table(trie, monkeypatch):
    monkeypatch.setattr("quarry.llm.common.HOT_ROWS", 20)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 2)
    monkeypatch.setattr(prefix_trie, "STEPS_AT_ONCE", 3)
    rows = [(c, 0, "system", "be kind", "x") for c in range(60)] + [(c, 1, "user", f"question {c % 40}", "x") for c in range(60)]
    rows += [(3, t, "user", f"{t}", "x") for t in range(2, 60)] + [(5, 9, "user", "long " * 50_000, "x")]
    assert trie(rows) == brute_force(rows)
    assert trie([]) == []


def test_one_conversation_over_many_tasks(spark):
    rows = [(1, 0, "user", "a", ""), (3, 0, "user", "b", "")] + [(2, t, "user", str(t % 7), "") for t in range(3000)]
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = numbered_turns(conversations, 0)
    assert [r.place for r in found.filter("conv_id = 2").orderBy("place").collect()] == list(range(1, 3001))
    # the fingerprint of the whole is the same however many tasks it took
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        alone = numbered_turns(conversations, 0)
        assert sorted(found.collect()) == sorted(alone.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_computed_again_when_fingerprints_meet(trie, monkeypatch):
    bases, used = prefix_trie.bases, []

    def weak(seed):
        used.append(seed)
        return [1, 1] if seed == 0 else bases(seed)  # base 1 forgets the order of turns

    monkeypatch.setattr(prefix_trie, "bases", weak)
    rows = [(c, t, "user", x, "") for c, words in ((0, "abcde"), (20, "badce"), (40, "abced")) for t, x in enumerate(words)]
    assert trie(rows) == brute_force(rows)
    assert 1 in used
