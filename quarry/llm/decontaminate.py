"""Benchmark passages found in documents, as a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document contains a window only if
it contains the window's rarest word, so of the words ordered by rarity in the documents, that one is
the prefix to join on. The join keeps a candidate only if the whole window fits into the document
at that position (its length and positional bounds), and then compares the window word by word.

Words are runs of characters outside ``[\\x00-/:-`{-\\x7F]`` after A-Z is lower-cased. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, stored

WINDOW_WORDS = 10
# Windows are short texts; at most this many are broadcast, some tens of MB. More are shuffled.
BROADCAST_WINDOWS = 200_000


def words_of(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """``(item, window)``: every run of ``size`` words of an item; a shorter item is one window."""
    items = benchmark.select(F.col(item_col).alias("item"), words_of(F.col(text_col)).alias("words"))
    items = items.filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.select("item", "words", F.explode(starts).alias("at")).select(
        "item", F.concat_ws(" ", F.slice("words", F.col("at"), F.lit(size))).alias("window")
    ).distinct()


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = WINDOW_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """``(report, spans)``.

    ``report`` has a row for every row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``n_items``, ``items_sha256`` (of the item ids sorted as strings and joined by
    commas) and ``contaminated``. ``spans`` has the occurrences: id, ``start`` and ``end`` in words, and the
    ``window``. NULL and texts without words hit nothing. Rows that repeat an id are judged
    by their own text. Items without an id hit words but are not counted as items.
    """
    windows = stored(item_windows(benchmark, item_col, item_text_col, size), "benchmark-windows")
    distinct = windows.select("window").distinct()
    small = distinct.count() <= BROADCAST_WINDOWS
    sized = F.broadcast if small else (lambda df: df)

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words_of(F.col(text_col)).alias("words"))
    tokens = distinct.select("window", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    vocabulary = tokens.select("word").distinct()
    found = texts.select(F.explode("words").alias("word")).join(sized(vocabulary), "word").groupBy("word").count()
    # a window with a word that no document has can't occur: the inner join of its rarest word drops it
    rarest = (
        tokens.join(found, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"))
        .filter("rarest.n > 0")
    )
    prefixes = stored(
        rarest.select("window", "rarest.word", "rarest.offset", F.size(F.split("window", " ")).alias("length")), "rarest-words"
    )
    start = F.col("place") - F.col("offset")
    candidate = texts.select("id", "text_hash", "words", F.posexplode("words").alias("place", "word")).join(
        sized(prefixes.withColumnRenamed("word", "prefix")),
        (F.col("word") == F.col("prefix"))
        & (start >= 0)
        & (start + F.col("length") <= F.size("words"))
        & (F.concat_ws(" ", F.slice("words", start + 1, F.col("length"))) == F.col("window")),
    )
    spans = stored(
        candidate.select("id", "text_hash", start.alias("start"), (start + F.col("length")).alias("end"), "window"), "benchmark-spans"
    )

    row = ["id", "text_hash"]
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], x["end"]).alias("end"),
        ),
    )
    hit = spans.groupBy(*row).agg(merged["n"].alias("n_hit"))
    items = spans.select(*row, "window").distinct().join(sized(windows), "window").groupBy(*row)
    items = items.agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))

    def same(other: DataFrame) -> Column:
        return counted["id"].eqNullSafe(other["id"]) & (counted["text_hash"] == other["text_hash"])

    counted = texts.select(*row, F.size("words").cast("bigint").alias("n_words"))
    hits = hit.alias("h").join(
        items.alias("i"), F.col("h.id").eqNullSafe(F.col("i.id")) & (F.col("h.text_hash") == F.col("i.text_hash")), "left"
    ).select("h.id", "h.text_hash", "n_hit", "items")
    report = counted.join(hits, same(hits), "left").select(
        counted["id"].alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
    return report, spans.select(F.col("id").alias(id_col), "start", "end", "window")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))[0]
