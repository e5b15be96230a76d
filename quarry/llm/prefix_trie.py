"""The trie of shared conversation prefixes, built from composable fingerprints instead of texts.

A conversation is a sequence of turns. Its fingerprint is a polynomial over the hashes of its turns modulo 2**64, in
two lanes. Such fingerprints form a monoid: ``F(xy) = F(x) * base**len(y) + F(y)``. Two things follow:

* the fingerprints of all prefixes are running products. A range sort deals them to many tasks, each of which starts
  from the product of the tasks before it, so one conversation may be larger than a task;
* a conversation that is rebuilt from the head of another one and its own later turns needs neither text. The head's
  product, and the own product behind the cut, give the fingerprint of each of its prefixes.

Conversations that start with the same turns have a prefix fingerprint in common, which makes them members of one node.
Every member refers to a stored turn. Where the members of a node refer to different ones, those turns' roles and texts
are compared. If any differ, or two sequences share a fingerprint, all is computed again with other bases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import join_counted, join_hot, read_table, stored
from quarry.llm.wordhash import powers

LANES = ("1", "2")
NODE = ["depth", "f1", "f2"]
LONGEST_HEAD = 3  # turns that a rebuilt conversation may take from its base, at most
IDS_AT_ONCE = 9  # a list of ids is cut into the stretches of 2**9 possible ids
STEPS_AT_ONCE = 10  # a path is added up in stretches of 2**10 turns
WORD = r"[^\x20\x09-\x0D]+"


def bases(seed: int) -> list[int]:
    """An odd base for each lane; a remainder of 5 modulo 8 gives it as many different powers as there can be."""
    return [int(b) * 8 + 5 for b in np.random.default_rng(seed).integers(1 << 40, 1 << 60, len(LANES))]


def combined(head: np.ndarray, tail: np.ndarray, tail_length: np.ndarray, base: int) -> np.ndarray:
    """The fingerprints of sequences, each made of two."""
    return head * np.power(np.uint64(base), tail_length.astype(np.uint64)) + tail


def unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def rebuilt(base: int, head: Column, cut: Column, prefix: Column, n: Column) -> Column:
    """The fingerprint of ``head`` and the last ``n`` turns of ``prefix``, whose other turns have the one of ``cut``."""

    def compose(head: pa.Array, cut: pa.Array, prefix: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array(combined(unsigned(head) - unsigned(cut), unsigned(prefix), n.to_numpy(), base).view(np.int64))

    return F.arrow_udf(compose, "bigint")(head, cut, prefix, n)


def without_last(base: int, prefix: Column, turn: Column) -> Column:
    """The fingerprint of a sequence without its last turn."""
    inverse = np.uint64(pow(base, -1, 1 << 64))
    return F.arrow_udf(lambda f, t: pa.array(((unsigned(f) - unsigned(t)) * inverse).view(np.int64)), "bigint")(prefix, turn)


def contents(conversations: DataFrame, seed: int) -> DataFrame:
    """``(conv_id, turn, role, text, t1, t2)``: every turn with a hash of its content for each lane."""
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    )
    return turns.select("*", *(F.xxhash64(F.lit(f"{seed} {lane}"), "role", "text").alias(f"t{lane}") for lane in LANES))


def numbered_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """``(conv_id, place, words, t1, t2, p1, p2)`` of every turn: its place in its conversation from 1, its number of
    words, its hashes, and the fingerprints of the conversation up to it.

    Turns stand in the order of ``turn``, NULL first; of equal ones, in the order of role and text, of which the first
    100 characters and a hash of the rest are compared.
    """
    base = bases(seed)
    order = ["conv_id", "turn", "role", "start", "t1"]
    turns = contents(conversations, seed).select(
        "conv_id", "turn", "role", F.substring("text", 1, 100).alias("start"), "t1", "t2", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words")
    )
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, place, products = None, 0, [np.uint64(0)] * len(LANES)  # where the batch before ended
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids = batch.column("conv_id").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            start = np.repeat(starts, np.diff(np.append(starts, n)))
            goes_on = (start == 0) & (ids[0] == conversation)
            places = np.arange(n) - start + 1
            out = []
            for lane, b, before in zip(LANES, base, products, strict=True):
                up, down = powers(b, n), powers(pow(b, -1, 1 << 64), n)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(unsigned(batch.column(f"t{lane}")) * down, dtype=np.uint64)])
                product = (sums[1:] - sums[start]) * up
                out.append(np.where(goes_on, combined(before, product, places, b), product))
            places = places + np.where(goes_on, place, 0)
            conversation, place, products = ids[-1], places[-1], [o[-1] for o in out]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("part", "conv_id", "words", "t1", "t2")), pa.array(places), *(pa.array(o.view(np.int64)) for o in out)],
                ["part", "conv_id", "words", "t1", "t2", "place", "p1", "p2"],
            )

    schema = "part int, conv_id bigint, words bigint, t1 bigint, t2 bigint, place bigint, p1 bigint, p2 bigint"
    turns = turns.select(F.spark_partition_id().alias("part"), "conv_id", "words", "t1", "t2").mapInArrow(number, schema)
    turns = stored(turns, "turns")

    # conversations that go on from one part of the sort into the next: one row a part at most
    last = F.max(F.struct("conv_id", "place", "p1", "p2")).alias("last")
    before, carried = None, []
    for part, first, last in turns.groupBy("part").agg(F.min("conv_id"), last).orderBy("part").collect():
        end = [last.conv_id, last.place, last.p1, last.p2]
        if before and before[0] == first:
            carried.append((part, *before))
            if first == last.conv_id:
                end = [first, before[1] + last.place]
                for b, head, tail in zip(base, before[2:], last[2:], strict=True):
                    total = (head * pow(b, last.place, 1 << 64) + tail) % (1 << 64)
                    end.append(total - (total >> 63 << 64))
        before = end
    if not carried:
        return turns.drop("part")
    heads = turns.sparkSession.createDataFrame(carried, "part int, conv_id bigint, before bigint, h1 bigint, h2 bigint")
    turns = turns.join(F.broadcast(heads), ["part", "conv_id"], "left").fillna(0, ["before", "h1", "h2"])
    whole = [rebuilt(b, F.col(f"h{lane}"), F.lit(0).cast("bigint"), F.col(f"p{lane}"), F.col("place")).alias(f"p{lane}") for lane, b in zip(LANES, base, strict=True)]
    return stored(turns.select("conv_id", (F.col("place") + F.col("before")).alias("place"), "words", "t1", "t2", *whole), "turns")


def rebuilt_prefixes(turns: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``(conv_id, depth, f1, f2, t1, t2, words, turn_conv_id, turn_place, ends)``: all prefixes of all rebuilt conversations,
    the empty ones included, each with its last turn and where that is stored. ``ends`` marks whole conversations.

    ``plan`` holds ``(conv_id, base_id, n_head)``: a rebuilt conversation is the first ``n_head`` turns of the base, as far as
    it has them, and the conversation's own turns after its first ``n_head``.
    """
    first = F.when(F.col("place") <= LONGEST_HEAD, F.struct("place", "words", "t1", "t2", "p1", "p2"))
    known = turns.groupBy("conv_id").agg(F.max("place").alias("n_own"), F.sort_array(F.collect_list(first)).alias("first"))
    heads = known.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base"))
    head = F.slice(F.coalesce("base", F.array().cast(known.schema["first"].dataType)), 1, F.col("n_head"))
    convs = plan.join(known, "conv_id").join(heads, "base_id", "left").withColumn("head", head)
    convs = convs.withColumn("head_length", F.size("head").cast("bigint"))
    none = F.lit(0).cast("bigint")
    at = {
        **{f"h{lane}": F.coalesce(F.get("head", F.size("head") - 1)[f"p{lane}"], none) for lane in LANES},
        **{f"c{lane}": F.coalesce(F.get("first", F.col("n_head") - 1)[f"p{lane}"], none) for lane in LANES},
    }
    length = F.col("head_length") + F.greatest(F.col("n_own") - F.col("n_head"), none)
    convs = stored(convs.select("conv_id", "base_id", "n_head", "head", "head_length", length.alias("length"), *(c.alias(n) for n, c in at.items())), "conversations")

    empty = convs.select("conv_id", none.alias("depth"), *(none.alias(c) for c in ("f1", "f2", "t1", "t2", "words")), none.alias("turn_conv_id"), none.alias("turn_place"), "length")
    taken = convs.select("conv_id", "base_id", "length", F.explode("head").alias("turn")).select(
        "conv_id", F.col("turn.place").alias("depth"), F.col("turn.p1").alias("f1"), F.col("turn.p2").alias("f2"), "turn.t1", "turn.t2", "turn.words",
        F.col("base_id").alias("turn_conv_id"), F.col("turn.place").alias("turn_place"), "length",
    )
    own = turns.join(convs.drop("head", "base_id"), "conv_id").filter("place > n_head").withColumn("n", F.col("place") - F.col("n_head"))
    whole = [rebuilt(b, F.col(f"h{lane}"), F.col(f"c{lane}"), F.col(f"p{lane}"), F.col("n")).alias(f"f{lane}") for lane, b in zip(LANES, bases(seed), strict=True)]
    own = own.select(
        "conv_id", (F.col("head_length") + F.col("n")).alias("depth"), *whole, "t1", "t2", "words", F.col("conv_id").alias("turn_conv_id"), F.col("place").alias("turn_place"), "length"
    )
    return stored(empty.union(taken).union(own).withColumn("ends", F.col("depth") == F.col("length")).drop("length"), "prefixes")


def all_equal(nodes: DataFrame, conversations: DataFrame, seed: int) -> bool:
    """Whether the members of every node start with the same turns.

    Equal fingerprints of a sequence and of its last turn leave equal ones for the rest, so it is enough that the last
    turns of a node's members have equal hashes, and that turns of equal hashes which nodes refer to have equal contents.
    """
    if nodes.filter("least_turn != most_turn").limit(1).count():
        return False
    unlike = stored(nodes.filter("turn != other_turn").select("least_turn.*").distinct(), "repeated-turns")
    texts = join_counted(contents(conversations, seed), unlike, ["t1", "t2"], "left_semi")
    texts = texts.groupBy("t1", "t2").agg(*(f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("role", "text")))
    return not texts.filter("min_role != max_role or min_text != max_text").limit(1).count()


def id_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: the SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    Tasks join stretches of ids, and one then reads the stretches of a node in order, a few at a time.
    """
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", IDS_AT_ONCE).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total, out = None, None, []
        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"]), strict=True):
                if key == node:
                    total.update(b",")
                else:
                    if node:
                        out.append((*node, total.hexdigest()))
                    node, total = key, hashlib.sha256()
                total.update(ids.encode())
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [*NODE, "ends_sha256"])
                out = []
        if node:
            out.append((*node, total.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [*NODE, "ends_sha256"])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(digest, "depth bigint, f1 bigint, f2 bigint, ends_sha256 string")


def subtree_sums(prefixes: DataFrame, nodes: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """For each node, the totals of columns of ``nodes`` over its subtree.

    Each node belongs to its member of the smallest id. The nodes of one member are the last ones of its path, so a node's
    total is the sum over its members of what each owns from there on: one running sum along every path, whatever its depth.
    """
    owned = nodes.select("conv_id", "depth", *(c.alias(n) for n, c in sums.items()))
    block = F.shiftright("depth", STEPS_AT_ONCE).alias("block")
    path = prefixes.select("conv_id", *NODE, block).join(owned, ["conv_id", "depth"], "left").fillna(0, list(sums))
    blocks = path.groupBy("conv_id", "block").agg(*(F.sum(n).alias(n) for n in sums))
    behind = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.sum(n).over(behind), F.lit(0)).alias(f"later_{n}") for n in sums))
    within = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    path = path.join(blocks, ["conv_id", "block"]).select(*NODE, *((F.sum(n).over(within) + F.col(f"later_{n}")).alias(n) for n in sums))
    return path.groupBy(*NODE).agg(*(F.sum(n).alias(n) for n in sums))


def prefix_trie(conversations: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The trie of the conversations rebuilt as ``plan`` says (see :func:`rebuilt_prefixes`), one row a node.

    ``conversations`` holds ``(conv_id, turn, role, text)``. A node stands for a different sequence of first turns, and its
    members are the conversations that start with it. Returned are the smallest member ``conv_id``, ``depth``, the
    parent's ``parent_conv_id``, the numbers ``n_convs``, ``n_children`` and ``n_leaves`` (nodes without children below, itself
    included), ``saved_tokens`` (words that the subtree's members need not store again), ``ends_sha256`` over the ids of
    the conversations that end there, and where the last turn is stored, as ``turn_conv_id`` and ``turn_place``.

    NULL roles and texts count as empty, rows without a ``conv_id`` are left out, repeated rows are turns of their own, and
    an empty table gives no row.
    """
    while True:
        turns = numbered_turns(conversations, seed)
        prefixes = rebuilt_prefixes(turns, plan, seed)
        turn, place = F.struct("t1", "t2"), F.struct("turn_conv_id", "turn_place")
        nodes = prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"),
            F.min(turn).alias("least_turn"), F.max(turn).alias("most_turn"), F.min(place).alias("turn"), F.max(place).alias("other_turn"),
        )
        nodes = stored(nodes, "nodes")
        if all_equal(nodes, conversations, seed):
            break
        seed += 1

    up = [without_last(b, F.col(f"f{lane}"), F.col(f"least_turn.t{lane}")).alias(f"up{lane}") for lane, b in zip(LANES, bases(seed), strict=True)]
    nodes = nodes.select("*", *up)
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("f1"), F.col("up2").alias("f2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")
    sums = subtree_sums(prefixes, nodes, {"saved_tokens": (F.col("n_convs") - 1) * F.col("words"), "n_leaves": (F.col("n_children") == 0).cast("bigint")})
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("f1").alias("up1"), F.col("f2").alias("up2"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    nodes = join_hot(nodes, parents, ["depth", "up1", "up2"], "n_children")
    found = nodes.join(sums, NODE).join(id_digests(prefixes.filter("ends").select("conv_id", *NODE)), NODE, "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    at = [F.when(F.col("depth") > 0, F.col(f"turn.{c}")).alias(c) for c in ("turn_conv_id", "turn_place")]
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"), *at
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, each started with up to three turns of the first of its twenty.

    The number of turns taken is the CRC-32 of the id as text, modulo 4.
    """
    conversations = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    c = F.col("conv_id")
    plan = conversations.filter("conv_id is not null").select(c.cast("bigint").alias("conv_id")).distinct()
    plan = plan.select(c, (c - c % 20).alias("base_id"), (F.crc32(c.cast("string")) % 4).cast("int").alias("n_head"))
    return prefix_trie(conversations, plan)
