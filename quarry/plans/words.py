"""Word-count jobs, runnable over a folder holding ``book_texts.parquet``.

``book_texts`` holds text files as rows ``(book_id, path, arrived_at, body)``, one row per
whole file: the shape :func:`quarry.sources.files.scan_files` gives for files on disk. Each
``run_*`` job takes such a DataFrame and an output folder; the ``(spark, data_dir)`` forms
write under the session's shared work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import lines as line_ops
from quarry.operators import wordcount as wc
from quarry.operators.relational import spread
from quarry.plans.common import read_table, written
from quarry.session import new_output_dir, session_setting
from quarry.sinks.keyed import sink_upsert, sink_wide_column
from quarry.sinks.tables import CSV_READ_OPTIONS, sink_compacted
from quarry.sinks.text import read_text_tsv, read_text_tuple, sink_text_tsv, sink_text_tuple
from quarry.sources.files import lines_of_files, scan_files

BOOK_TABLE = "book_texts"


def book_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text files, spread over all cores when the scan yields fewer partitions."""
    return spread(read_table(spark, data_dir, BOOK_TABLE))


def _as_counts(df: DataFrame) -> DataFrame:
    return df.select("word", F.col("n").cast("bigint").alias("n"))


def run_word_count(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Split-rule word count of every file, written as ``(word,n)`` lines to a new folder."""
    sink_text_tuple(wc.count_words(files, "body", "split"), "word", "n", out_dir)
    return _as_counts(read_text_tuple(spark, out_dir, "word", "n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch word count: split on spaces and punctuation, lower-case, count."""
    return run_word_count(spark, book_texts(spark, data_dir), new_output_dir(spark, "word_count"))


def run_word_count_stripped(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Strip-rule word count, written as ``word<TAB>n`` lines."""
    sink_text_tsv(wc.count_words(files, "body", "strip"), "word", "n", out_dir)
    return _as_counts(read_text_tsv(spark, out_dir, "word", "n"))


def word_count_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count that deletes punctuation inside words instead of splitting on it."""
    return run_word_count_stripped(spark, book_texts(spark, data_dir), new_output_dir(spark, "word_count_stripped"))


def run_word_count_small_files(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The stripped word count over the small files under ``root``, each read whole.

    Spark's whole-file reader packs many files into each task, up to
    ``spark.sql.files.maxPartitionBytes`` (128 MiB by default), so thousands of small files cost
    a few tasks instead of one task each. Names starting with '_' or '.' are skipped by the file
    source.
    """
    return run_word_count_stripped(spark, spread(scan_files(spark, root)), out_dir)


def word_count_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stripped word count over the text files given as whole-file rows."""
    files = read_table(spark, data_dir, BOOK_TABLE)
    return run_word_count_stripped(spark, spread(files), new_output_dir(spark, "word_count_small_files"))


def run_word_count_keep_ellipsis(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Keep-ellipsis word count, written as one CSV file, replacing earlier output.

    The single file is made by a final one-partition shuffle, so the count itself stays
    parallel.
    """
    sink_compacted(wc.count_words(files, "body", "keep_ellipsis"), out_dir, 1, fmt="csv")
    back = spark.read.schema("word STRING, n BIGINT").options(**CSV_READ_OPTIONS).csv(out_dir)
    return back


def word_count_keep_ellipsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count whose tokenizer keeps an ellipsis inside a word."""
    return run_word_count_keep_ellipsis(spark, book_texts(spark, data_dir), new_output_dir(spark, "word_count_keep_ellipsis"))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept apart per file."""
    return wc.count_words_by(book_texts(spark, data_dir), ["path"], "body", "split")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, the number of files holding it and its total count."""
    return wc.document_frequency(book_texts(spark, data_dir), "path", "body", "split")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best set each file apart from the others."""
    return wc.file_keywords(book_texts(spark, data_dir), ["book_id", "path"])


def run_word_line_index(spark: SparkSession, lines: DataFrame, id_cols: list[str], out_dir: str) -> DataFrame:
    """Write the lines of each word, sorted by word, so that a lookup reads only the files and row groups that can hold it.

    ``lines`` come from whole files (:func:`lines_of_files`) or, for files of any size, from ``scan_numbered_lines``. Each partition of
    ``word_lines`` is a range of words already, and as its rows are sorted, one pass over them gathers the lines of each word.
    """
    found = wc.word_lines(lines, id_cols, lambda pieces: written(spark, pieces, "word_pieces")).sortWithinPartitions("word", *id_cols)
    with session_setting(spark, "spark.sql.execution.replaceHashWithSortAgg", "true"):
        found.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def word_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the text files with the numbers of the lines that hold it."""
    lines = lines_of_files(book_texts(spark, data_dir), keep=["book_id", "path"])
    return run_word_line_index(spark, lines, ["book_id", "path"], new_output_dir(spark, "word_line_index"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of words that follow each other far more often than chance."""
    return wc.collocations(written(spark, wc.word_pairs(book_texts(spark, data_dir)), "word_pairs"))


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All word counts from the rarest word to the most common, with their position."""
    return wc.frequency_ranking(wc.count_words(book_texts(spark, data_dir), "body", "split"))


def token_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its file and place."""
    return wc.token_occurrences(book_texts(spark, data_dir), "book_id", "body", "split")


def line_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every file with their starting byte offset."""
    return line_ops.line_offsets(book_texts(spark, data_dir))


def run_word_count_to_keyed_table(spark: SparkSession, files: DataFrame, store: DataFrame, out_dir: str) -> DataFrame:
    """Upsert split-rule word counts into a keyed ``(key, value)`` store; counts replace old
    values, never add to them. The new store is written to ``out_dir``."""
    counts = wc.count_words(files, "body", "split").select(
        F.col("word").alias("key"), F.col("n").cast("bigint").alias("value"), F.lit(1).cast("long").alias("seq")
    )
    base = store.select("key", F.col("value").cast("bigint").alias("value"))
    return sink_upsert(base, counts, ["key"], "seq", ["value"], out_dir)


def word_count_to_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count saved into the existing key/value store ``kv_base``."""
    store = read_table(spark, data_dir, "kv_base")
    return run_word_count_to_keyed_table(spark, book_texts(spark, data_dir), store, new_output_dir(spark, "word_count_kv"))


def run_word_count_to_wide_column(
    spark: SparkSession, files: DataFrame, out_dir: str, tokenizer: str = "split", qualifier: str = "word"
) -> DataFrame:
    """Word counts saved as cells: row key = word, cell ``number:<qualifier>`` = the count."""
    counts = wc.count_words(files, "body", tokenizer)
    return sink_wide_column(counts, "word", {"n": ("number", qualifier)}, out_dir)


def word_count_to_wide_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-rule word count saved into a wide-column store, count in ``number:word``."""
    return run_word_count_to_wide_column(spark, book_texts(spark, data_dir), new_output_dir(spark, "word_count_cells"))


def word_count_stripped_to_wide_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip-rule word count saved into a wide-column store, count in ``number:`` (empty
    qualifier)."""
    return run_word_count_to_wide_column(
        spark, book_texts(spark, data_dir), new_output_dir(spark, "word_count_stripped_cells"), "strip", ""
    )
