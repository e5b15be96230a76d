"""From raw documents to token ids: the cleaning pipeline of a training corpus.

``run(spark, data_dir)`` reads the tables ``documents``, ``labels`` and ``benchmark`` of a folder and applies ``STAGES`` in
order. Each stage gets the documents that the one before it kept; its result is written once and read
back, so a lost executor costs no finished stage. The filtering stages return the rows they keep with all
their columns as they are. They decide about each row by itself, also if its id is missing or repeated. Of copies the one with the
smallest id stays, and of rows with equal ids any one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import join_counted, read_table, stored
from quarry.llm.decontaminate import contamination
from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.jaccard import similar_groups
from quarry.llm.pieces import encoded_documents
from quarry.llm.quality import labelled_training_rows, score, train


def keyed(docs: DataFrame) -> DataFrame:
    """``(key, text, row)`` for every row: a key of its own, in the order of the ids, and all its columns.

    Ids that are all there and differ are the keys. Otherwise the rows are numbered in their order, those without an id last, and stored
    with their numbers.
    """
    rows = docs.select(F.col("doc_id").alias("key"), "text", F.struct("*").alias("row"))
    if rows.groupBy("key").count().filter("key is null or count > 1").isEmpty():
        return rows
    ordered = rows.orderBy(F.col("key").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.withColumn("key", F.monotonically_increasing_id()), "numbered-documents")


def without(rows: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents of ``rows`` without the keys of ``rejected``."""
    return join_counted(rows, stored(rejected.select("key"), name), "key", "left_anti").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    network = train(labelled_training_rows(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels")))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score(rows, network, ["row"]).filter("predicted = 1").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with equal texts."""
    rows = keyed(docs)
    return without(rows, exact_duplicates(rows, "key").filter("not kept"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most of its five-word sequences."""
    rows = keyed(docs)
    return without(rows, similar_groups(rows, "key", words=5, percent=80).filter("key != component_id"), "near-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without any benchmark passage."""
    rows = keyed(docs)
    report, _ = contamination(rows, read_table(spark, data_dir, "benchmark"), id_col="key")
    return without(rows, report.filter("contaminated"), "contaminated")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as SentencePiece ids, with the text that they decode to."""
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents that pass every stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
