"""Word counts and the token rows beneath them.

Tokens come from one of the tokenizers of :mod:`quarry.functions.text`; the array is exploded
JVM-side and counted with a hash aggregate whose partial step runs before the shuffle, so a
very common word costs one row per task in the exchange, not one per occurrence.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quarry.functions.text import tokenizer as get_tokenizer
from quarry.operators.relational import number_rows

# Ship this module's functions to Python workers by value, so executors need no copy of the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def explode_tokens(df: DataFrame, text_col: str, tokenizer: str = "split", keep: list[str] | None = None) -> DataFrame:
    """One row per token (``word``) with the ``keep`` columns; text without tokens gives none."""
    keep = keep or []
    return df.select(*keep, F.explode(get_tokenizer(tokenizer)(F.col(text_col))).alias("word"))


def count_words(df: DataFrame, text_col: str, tokenizer: str = "split") -> DataFrame:
    """``(word, n)``: occurrences of each token over all rows."""
    return explode_tokens(df, text_col, tokenizer).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_words_by(df: DataFrame, group_cols: list[str], text_col: str, tokenizer: str = "split") -> DataFrame:
    """``(group..., word, n)``: occurrences of each token within each group."""
    tokens = explode_tokens(df, text_col, tokenizer, keep=group_cols)
    return tokens.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(files: DataFrame, id_col: str = "path", text_col: str = "body", tokenizer: str = "split") -> DataFrame:
    """``(word, n_files, n)``: how many files hold each token, and its total occurrences.

    Counts per file first (partial aggregates), then per word, so a common word costs one row
    per file and task, never one per occurrence.
    """
    per_file = count_words_by(files, [id_col], text_col, tokenizer)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n"))


def file_keywords(files: DataFrame, id_cols: list[str], text_col: str = "body", n_words: int = 10) -> DataFrame:
    """``(id..., rank, word, n, n_files, score)``: the words that best set each file apart from the others.

    The score is a word's occurrences in the file times the logarithm of all files over those that hold the word. Words of every
    file have no score. Words come from the ``split`` rule, with tabs and the quotes “ and ’ as further marks. Scores are
    compared after rounding to nine places, ties by word.
    """
    marked = files.select(*id_cols, F.translate(text_col, "\t“’", "   ").alias("text"))
    counts = count_words_by(marked, id_cols, "text", "split")
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    held = held.crossJoin(F.broadcast(files.agg(F.count(F.lit(1)).alias("all_files")))).where("n_files < all_files")  # one row is added to each
    score = F.col("n") * F.ln(F.col("all_files") / F.col("n_files"))
    best = Window.partitionBy(*id_cols).orderBy(F.desc(F.round("score", 9)), "word")
    ranked = counts.join(held, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= n_words).select(*id_cols, "rank", "word", "n", "n_files", "score")


def token_occurrences(files: DataFrame, id_col: str = "book_id", text_col: str = "body", tokenizer: str = "split") -> DataFrame:
    """``(id, token_no, word)``: every token with its 1-based place in its file's text."""
    tokens = files.select(id_col, F.posexplode(get_tokenizer(tokenizer)(F.col(text_col))).alias("pos", "word"))
    return tokens.select(id_col, (F.col("pos") + 1).cast("bigint").alias("token_no"), "word")


def numbers_by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id..., word, numbers)`` from ``(id..., line_no, words)``: the lines of each word among those that Spark hands over at once."""
    for batch in batches:
        words = batch.column("words")
        lines = batch.drop_columns(["words"]).take(pc.list_parent_indices(words))
        table = pa.Table.from_batches([lines]).append_column("word", pc.list_flatten(words))
        keys = [c for c in table.column_names if c != "line_no"]
        found = table.group_by(keys, use_threads=False).aggregate([("line_no", "list")])
        yield from found.select([*keys, "line_no_list"]).rename_columns([*keys, "numbers"]).to_batches()


def joined(numbers: Column) -> Column:
    """Numbers in ascending order, joined by commas."""
    return F.array_join(F.sort_array(numbers).cast("array<string>"), ",")


def word_lines(lines: DataFrame, id_cols: list[str], save: Callable[[DataFrame], DataFrame] = lambda pieces: pieces) -> DataFrame:
    """``(word, id..., n_lines, line_nos)``: for each word of a file, the numbers of the lines that hold it, ascending and joined by commas.

    Takes ``(id..., line_no, line)``, so the lines of a large file can come from many tasks. Each task first gathers the lines of a
    word by Arrow's grouping, as Spark would sort all occurrences to collect them. These pieces move once, to the partition of their
    range of words, where they stay sorted. Spark reads them twice, first to set the ranges; ``save`` can write them, so that the lines
    are not split into words again.
    """
    words = lines.select(*id_cols, "line_no", F.array_distinct(get_tokenizer("split")("line")).alias("words"))
    gathered = StructType([*(words.schema[c] for c in id_cols), StructField("word", StringType()), StructField("numbers", ArrayType(LongType()))])
    pieces = words.mapInArrow(numbers_by_word, gathered).select("word", *id_cols, F.size("numbers").alias("n"), joined(F.col("numbers")).alias("part"))
    pieces = save(pieces).repartitionByRange("word", *id_cols).sortWithinPartitions("word", *id_cols)
    found = pieces.groupBy("word", *id_cols).agg(F.sum("n").alias("n_lines"), F.collect_list("part").alias("parts"))
    merged = joined(F.split(F.array_join("parts", ","), ",").cast("array<bigint>"))
    return found.select("word", *id_cols, "n_lines", F.when(F.size("parts") == 1, F.col("parts")[0]).otherwise(merged).alias("line_nos"))


def word_pairs(files: DataFrame, text_col: str = "body") -> DataFrame:
    """``(first, second, n)``: how often a word follows another, across lines and punctuation, but not from file to file."""
    words = files.select(get_tokenizer("split")(text_col).alias("words"))
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    follow = F.arrays_zip(F.slice("words", 1, n_pairs).alias("first"), F.slice("words", 2, n_pairs).alias("second"))
    return words.select(F.inline(follow).alias("first", "second")).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def collocations(pairs: DataFrame, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """``(first, second, n, score)``: pairs of words that follow each other far more often than chance.

    The score is the log-likelihood ratio of the pair's two-by-two table against independent words; 10.83 is exceeded by chance
    once in a thousand pairs. ``pairs`` are those of :func:`word_pairs`, written first, as they are read several times.
    """
    firsts = pairs.groupBy("first").agg(F.sum("n").cast("double").alias("a"))
    seconds = pairs.groupBy("second").agg(F.sum("n").cast("double").alias("b"))
    found = pairs.where(F.col("n") >= min_count).join(firsts, "first").join(seconds, "second")
    found = found.withColumn("total", pairs.agg(F.sum("n").cast("double")).scalar())
    n, a, b, total = (F.col(c) for c in ("n", "a", "b", "total"))
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
    score = 2 * sum(F.when(seen > 0, seen * F.ln(seen * total / expected)).otherwise(0.0) for seen, expected in cells)
    found = found.where(n * total > a * b).select("first", "second", "n", score.alias("score"))
    return found.where(F.round("score", 6) >= min_score)


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Word counts in ascending count order, ties by word (a range-partitioned global sort)."""
    return counts.orderBy(F.col("n").asc(), F.col("word").asc())


def frequency_ranking(counts: DataFrame) -> DataFrame:
    """``(word, n, position)``: words from the rarest to the most common, ties by word."""
    ranked = number_rows(counts, [F.col("n").asc(), F.col("word").asc()], "position")
    return ranked.select("word", "n", "position")
