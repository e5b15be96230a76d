"""Lines that repeat an earlier line of the corpus but for one word, found by deletion neighbourhoods.

Two lines are one edit apart if a word was replaced, inserted or deleted. Then deleting one word from
either, or from the longer one, gives the same text, so lines that share such a variant are the candidates.
A line has a variant for each of its words, too many to shuffle for every line. Lines are therefore compared in two
steps, and both are complete:

1. Variants with a quarter of the line deleted, a few per line. Lines that are one edit apart share one of them.
2. For the lines that share one with another line, the variants with one word deleted. Per variant only the first lines are
   joined with the others, never all pairs, and the edit distance of each pair is verified on its words.

The earliest line, by document id and then by place, stays. A line goes if an earlier one that stays is equal or one edit
away. Of a chain of ever more edited lines the second therefore goes, and the third stays unless it is also close to the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import discard, join_counted, read_table, stored
from quarry.llm.wordhash import INVERSE, MULTIPLIER, mix, placed_words, powers, text_bytes

BLOCKS = 4
MIN_WORDS = 5
BYTES_AT_ONCE = 1 << 20
LAST = (1 << 63) - 1


class Lines:
    """The lines with words of a few texts: ``text``, ``start`` and ``end`` in characters, ``size`` in words."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        self.words, starts = placed_words(data, offsets)
        text = np.searchsorted(offsets, starts, side="right") - 1
        line = np.cumsum(data == 10)[starts] if len(data) else starts
        new = np.ones(len(starts), bool)
        new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.append(self.first, len(starts)))
        self.text = text[self.first]
        breaks = np.append(np.flatnonzero(data == 10), len(data))
        begin = starts[self.first]
        stop = np.minimum(breaks[np.searchsorted(breaks, begin)], offsets[self.text + 1])
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.start, self.end = (characters[x] - characters[offsets[self.text]] for x in (begin, stop))
        self.down = powers(INVERSE, len(starts) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * powers(MULTIPLIER, len(starts)), dtype=np.uint64)])

    def hashes(self, rows: np.ndarray, cut: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Hashes of lines ``rows`` without their words from ``cut`` to before ``until``."""
        first = self.first[rows]
        head = self.sums[first + cut] - self.sums[first]
        tail = self.sums[first + self.size[rows]] - self.sums[first + until]
        return mix((head + tail * self.down[until - cut]) * self.down[first] + (self.size[rows] - until + cut).astype(np.uint64))

    def whole(self) -> np.ndarray:
        none = np.zeros(len(self.first), np.int64)
        return self.hashes(np.arange(len(self.first)), none, none)

    def block_variants(self) -> np.ndarray:
        """One row per line: its hashes without each block, as a line of its length and as one that lacks a word."""
        rows, out = np.arange(len(self.first)), []
        for lacking in (0, 1):
            full = self.size + lacking
            for k in range(BLOCKS):
                cut, until = k * full // BLOCKS, (k + 1) * full // BLOCKS - lacking
                out.append(mix(self.hashes(rows, cut, np.maximum(cut, until)) + (full * BLOCKS + k).astype(np.uint64)))
        return np.column_stack(out)


def some(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    """The lines of a batch with the columns ``id`` and ``text``, about ``BYTES_AT_ONCE`` bytes at a time."""
    ends, at = text_bytes(batch.column("text"))[1], 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE)) - 1)
        yield batch.slice(at, end - at), Lines(batch.column("text").slice(at, end - at))
        at = end


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether two word lists differ by at most one word replaced, inserted or deleted."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def lines_near_kept_ones(variants: DataFrame) -> DataFrame:
    """``(at, kept)``: every line that is one edit away from an earlier line that stays, with such a line.

    ``variants`` holds ``(at, key, role)``: the rank of a line, and its variants. Two lines face each other at a key if both
    have role 0, or one has role 1 and the other role 2. Lines are decided in steps. A line goes once it faces an earlier one that
    stays, and stays once it faces no earlier one that is open. Both need only the first line of each kind per key. The first
    open line of all can always be decided, so the steps end; decided lines leave the tables.
    """
    role = F.col("role")
    n = [F.count_if(role == k) for k in range(3)]
    shared = variants.groupBy("key").agg((n[0] > 1).alias("same"), ((n[1] > 0) & (n[2] > 0)).alias("longer")).filter("same or longer")
    shared = stored(shared.select("key"), "shared-line-variants")
    rows = stored(join_counted(variants, shared, "key", "left_semi").withColumn("stays", F.lit(False)), "open-lines")

    def first_facing(state: str) -> Column:
        first = F.when(role == 0, F.col(f"{state}0")).when(role == 1, F.col(f"{state}2")).otherwise(F.col(f"{state}1"))
        return F.when(first < F.col("at"), first)

    removed = []
    while True:
        kinds = {f"{state}{k}": (role == k) & (F.col("stays") == (state == "kept")) for state in ("kept", "open") for k in range(3)}
        least = stored(rows.groupBy("key").agg(*(F.min(F.when(kind, F.col("at"))).alias(name) for name, kind in kinds.items())), "first-variants")
        seen = join_counted(rows.filter("not stays"), least, "key", "inner")
        lines = seen.groupBy("at").agg(F.min(first_facing("kept")).alias("kept"), (F.count(first_facing("open")) == 0).alias("stays"))
        lines = stored(lines, "decided-lines")
        removed.append(lines.filter("kept is not null").select("at", "kept"))
        left = lines.filter("kept is null").select("at", "stays")
        done = left.filter("not stays").isEmpty()
        if not done:
            # a line that stays is needed for one more step, in which all that it removes go
            following = stored(rows.filter("not stays").drop("stays").join(left, "at"), "open-lines")
        discard(least)
        discard(rows)
        if done:
            return reduce(DataFrame.unionByName, removed)
        rows = following


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, start, end, edits, kept_id, kept_start)``: every line to remove, with its place in characters, the edits (0 or 1)
    between it and an earlier line that stays, and the place of that line.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Lines of fewer than ``min_words``
    words are removed only if they are equal, and lines without words never. Rows that repeat an id and its text are
    one occurrence, and rows without an id come after all others. Rows that repeat an id with another text are compared like
    any others; of their lines that start at the same place, the one with the smaller hash counts as earlier.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST)).alias("id"), F.col(text_col).alias("text"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, lines in some(batch):
                keys = lines.block_variants().view(np.int64)
                long = lines.size >= min_words
                bounds = np.concatenate([[0], np.cumsum(long * keys.shape[1])]).astype(np.int32)
                columns = [part.column("id").take(pa.array(lines.text)), pa.array(lines.start), pa.array(lines.end), pa.array(lines.whole().view(np.int64))]
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[long].ravel())))
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "end", "line", "keys"])

    rows = stored(texts.mapInArrow(keyed, "id bigint, start bigint, end bigint, line bigint, keys array<bigint>"), "lines")
    firsts = rows.groupBy("line").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts, "first-lines")

    # lines that share a block variant with another line, and their words
    postings = rows.select("line", F.explode("keys").alias("key"))
    shared = stored(postings.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a != b").select("key"), "shared-variants")
    near = stored(join_counted(postings, shared, "key", "left_semi").select("line").distinct().join(firsts.select("line", "first"), "line"), "near-lines")

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, lines in some(batch):
                text = part.column("text").to_pylist()
                found = [text[t][a:b] for t, a, b in zip(lines.text.tolist(), lines.start.tolist(), lines.end.tolist(), strict=True)]
                columns = [part.column("id").take(pa.array(lines.text)), pa.array(lines.start), pa.array(lines.whole().view(np.int64)), pa.array(found, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "line", "words"])

    places = near.select("line", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"))
    words = texts.mapInArrow(spelled, "id bigint, start bigint, line bigint, words string")
    words = join_counted(words, places, "line", "inner").filter("id = first_id and start = first_start")
    lines = stored(words.select("line", F.struct("id", "start").alias("first"), "words").dropDuplicates(["line"]), "near-line-words")

    def one_less(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in some(batch.rename_columns(["id", "text"])):
                row = np.repeat(np.arange(len(found.size)), found.size)
                place = np.arange(len(row)) - found.first[row]
                less = found.hashes(row, place, place + 1)
                # replaced: both lines lack the same place; inserted: the shorter line is the variant itself
                key = np.concatenate([mix(less + mix(((found.size[row] << 32) + place + 1).astype(np.uint64))), less, found.whole()])
                role = np.repeat([0, 1, 2], [len(row), len(row), len(found.size)])
                of = np.concatenate([row, row, np.arange(len(found.size))])
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(found.text[of])), pa.array(key.view(np.int64)), pa.array(role)], ["line", "key", "role"])

    variants = lines.select("line", "words").mapInArrow(one_less, "line bigint, key bigint, role bigint")
    ranks = lines.select("line", F.struct("first.id", "first.start", "line").alias("at"))
    variants = stored(variants.join(ranks, "line").select("at", "key", "role"), "line-variants")
    pairs = lines_near_kept_ones(variants)

    # bytes know only ASCII white space and letters, as the keys do
    verify = F.arrow_udf(
        lambda a, b: pa.array([within_one_edit(x.encode().lower().split(), y.encode().lower().split()) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)]), "boolean"
    )
    pairs = pairs.select(F.col("at.line").alias("line"), "kept", F.col("kept.line").alias("other"))
    pairs = pairs.join(lines.select("line", "words"), "line").join(lines.select(F.col("line").alias("other"), F.col("words").alias("other_words")), "other")
    edited = pairs.filter(verify("words", "other_words")).select("line", F.col("kept.id").alias("near_id"), F.col("kept.start").alias("near_start"))

    gone = firsts.join(edited, "line", "left").filter("n > 1 or near_id is not null")
    gone = stored(gone.select("line", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"), "near_id", "near_start"), "repeated-lines")
    again = (F.col("id") != F.col("first_id")) | (F.col("start") != F.col("first_start"))
    near = F.col("near_id").isNotNull()
    out = join_counted(rows.drop("keys"), gone, "line", "inner").filter(again | near)
    return out.select(
        F.nullif("id", F.lit(LAST)).alias(id_col), "start", "end", F.when(near, 1).otherwise(0).alias("edits"),
        F.nullif(F.when(near, F.col("near_id")).otherwise(F.col("first_id")), F.lit(LAST)).alias("kept_id"),
        F.when(near, F.col("near_start")).otherwise(F.col("first_start")).alias("kept_start"),
    ).distinct()


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, with up to one word changed."""
    return repeated_lines(read_table(spark, data_dir, "documents"))
