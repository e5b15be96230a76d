"""Passages that repeat anywhere in a corpus, found by hashing their lines and sentences.

Texts are cut into units, sentences and lines, and each unit is normalised to its lower-case words and
hashed. Equal digests are grouped over the whole corpus; the occurrence that comes first, by document id and then by
place, stays and all others are repeats. Repeats that follow one another form a passage, and passages
of at least ``min_words`` words are removed: by default all of them.

Copies of a unit are added up before they are shuffled, so a line of any number of copies is one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import join_counted, read_table, stored
from quarry.llm.wordhash import mix, placed_words, text_bytes

DOCUMENT_WORDS = 30  # shorter passages of documents are phrases that any two may share
BYTES_AT_ONCE = 1 << 20
NOT_IN_WORDS = tuple(b for b in range(128) if not chr(b).isalnum())
UNIT_ENDS = tuple(b"\n.!?")
LAST = (1 << 63) - 1


def units(texts: pa.Array) -> dict[str, np.ndarray]:
    """The units of all texts in order: the number of their text, ``unit`` (its number there), ``start`` and ``end`` in
    characters, ``n_words`` and two 64-bit digests. A unit ends before the next one starts."""
    data, offsets = text_bytes(texts)
    words, starts = placed_words(data, offsets, NOT_IN_WORDS)
    text = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.cumsum(np.isin(data, UNIT_ENDS))
    new = np.ones(len(words), bool)
    new[1:] = (text[1:] != text[:-1]) | (breaks[starts[1:]] != breaks[starts[:-1]])
    first = np.flatnonzero(new)
    n_words = np.diff(np.append(first, len(words)))
    place = (np.arange(len(words)) - np.repeat(first, n_words)).astype(np.uint64)
    digests = [np.add.reduceat(mix(words * np.uint64(k) + mix(place + np.uint64(k))), first) if len(first) else np.zeros(0, np.uint64) for k in (3, 5)]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    of = text[first]
    begin, stop = starts[first], np.append(starts[first][1:], len(data))
    stop = np.minimum(stop, offsets[of + 1])
    return {
        "text": of,
        "unit": np.arange(len(of)) - np.searchsorted(of, of),
        "start": characters[begin] - characters[offsets[of]],
        "end": characters[stop] - characters[offsets[of]],
        "n_words": n_words,
        "h1": digests[0].view(np.int64),
        "h2": digests[1].view(np.int64),
    }


def repeated_passages(docs: DataFrame, min_words: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, start, end, n_words, kept_in)``: every passage of at least ``min_words`` words to remove, with its place in the
    original text in characters and the documents in which its units stay.

    NULL and texts without words have no passages. Texts are told apart by their id and hash: rows that repeat both are one
    occurrence, and different texts with one id, or without any, are documents of their own. Rows without an id come after all others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, at = text_bytes(batch.column(1))[1], 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE)) - 1)
                found = units(batch.column(1)[at:end])
                of = pa.array(found.pop("text"))
                names = [batch.column(c)[at:end].take(of) for c in ("id", "text_hash")]
                yield pa.RecordBatch.from_arrays([*names, *map(pa.array, found.values())], ["id", "text_hash", *found])
                at = end

    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST)).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    schema = "id bigint, text_hash bigint, unit bigint, start bigint, end bigint, n_words bigint, h1 bigint, h2 bigint"
    rows = stored(texts.mapInArrow(cut, schema), "text-units")
    place = ["id", "text_hash", "start"]
    groups = rows.groupBy("h1", "h2").agg(F.min(F.struct(*place)).alias("first"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.filter("n > 1").select("h1", "h2", *(F.col(f"first.{c}").alias(f"first_{c}") for c in place)), "repeated-units")
    repeats = join_counted(rows, groups, ["h1", "h2"], "inner").filter(" or ".join(f"{c} != first_{c}" for c in place))
    repeats = repeats.select("id", "text_hash", "unit", "start", "end", "n_words", "first_id").distinct()
    # units with consecutive numbers have the same distance to their rank: that numbers the passages of a text
    passage = F.col("unit") - F.dense_rank().over(Window.partitionBy("id", "text_hash").orderBy("unit"))
    return (
        repeats.withColumn("passage", passage)
        .groupBy("id", "text_hash", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"), F.array_sort(F.collect_set(F.nullif("first_id", F.lit(LAST)))).alias("kept_in"))
        .filter(F.col("n_words") >= min_words)
        .select(F.nullif("id", F.lit(LAST)).alias(id_col), "text_hash", "start", "end", "n_words", "kept_in")
    )


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the passages cut out of their texts; all other columns stay."""
    spans = passages.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    text = F.col(text_col)
    kept = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at")),
        lambda a, s: F.struct(F.concat(a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"])).alias("text"), s["end"].alias("at")),
        lambda a: F.concat(a["text"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    joined = docs.join(spans, docs[id_col].eqNullSafe(spans["_id"]) & (F.xxhash64(docs[text_col]) == spans["_hash"]), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(kept)).select(docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 30 words or more of the documents that an earlier one holds."""
    return repeated_passages(read_table(spark, data_dir, "documents"), DOCUMENT_WORDS)
