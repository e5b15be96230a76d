"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

The fingerprint of a text is its UTF-8 bytes read as one number in base 256, modulo a large prime.
It composes: ``H(ab) = H(a) * 256**len(b) + H(b)``. A long text is therefore cut into chunks that
many tasks hash at once, and the chunk hashes are combined by that length-shifted sum. Texts with
equal length and fingerprint are then compared chunk by chunk: equal chunks collapse in a
partial aggregate before any shuffle, so a group of any size costs each task one row per chunk, and
a chunk with two contents splits its group.

Texts count as equal when they are identical after each run of white space (``[ \\t-\\r]``) is
replaced by one space. NULL counts as the empty text. Of equal texts the one with the smallest id
stays; rows that repeat an id stay or go together. A row without an id stays only in a group in
which no row has one, and is compared by length and fingerprint alone.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import join_counted, join_hot, read_table, stored

CHUNK_CHARS = 65_536
MODULUS = 5770110290958575038932551330149687819  # a prime without special form; 16 bytes hold a fingerprint


def normalized(text: Column) -> Column:
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def chunks_of(text: Column, chars: int) -> Column:
    """The text cut every ``chars`` characters; the empty text is one empty chunk."""
    return F.when(F.length(text) <= chars, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))
    )


def hash_bytes(data: bytes, modulus: int = MODULUS) -> int:
    return int.from_bytes(data, "big") % modulus


def combine(parts: list[tuple[int, int]], modulus: int = MODULUS) -> int:
    """Fingerprint of a text from the ``(length in bytes, fingerprint)`` of its chunks in order."""
    total = 0
    for length, value in parts:
        total = (total * pow(256, length, modulus) + value) % modulus
    return total


def fingerprints(docs: DataFrame, id_col: str, text_col: str, chunk_chars: int, modulus: int) -> DataFrame:
    """``(id, n_bytes, fingerprint, text_sha256)`` of every row."""

    @F.arrow_udf("binary")
    def chunk_hash(data: pa.Array) -> pa.Array:
        return pa.array([hash_bytes(x.as_py(), modulus).to_bytes(16, "big") for x in data], pa.binary())

    @F.arrow_udf("binary")
    def combined(parts: pa.Array) -> pa.Array:
        return pa.array(
            [
                combine([(p["n"], int.from_bytes(p["h"], "big")) for p in text], modulus).to_bytes(16, "big")
                for text in parts.to_pylist()
            ],
            pa.binary(),
        )

    texts = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    whole = texts.filter(F.length("text") <= chunk_chars).select(
        "id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        chunk_hash(F.col("text").cast("binary")).alias("fingerprint"),
        "text_sha256",
    )
    pieces = (
        texts.filter(F.length("text") > chunk_chars)
        .select("id", "text_sha256", F.posexplode(chunks_of(F.col("text"), chunk_chars)).alias("k", "chunk"))
        .repartition("text_sha256", "k")
        .select(
            "id",
            "text_sha256",
            F.struct(
                "k", F.octet_length("chunk").alias("n"), chunk_hash(F.col("chunk").cast("binary")).alias("h")
            ).alias("part"),
        )
    )
    # rows that repeat an id and its text meet in one group here and are told apart again by count
    long = (
        pieces.groupBy("id", "text_sha256")
        .agg(F.array_sort(F.collect_set("part")).alias("parts"), F.count_if(F.col("part.k") == 0).alias("n_rows"))
        .select(
            "id",
            F.aggregate("parts", F.lit(0).cast("bigint"), lambda a, p: a + p["n"]).alias("n_bytes"),
            combined("parts").alias("fingerprint"),
            "text_sha256",
            F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("_row"),
        )
        .drop("_row")
    )
    return whole.unionByName(long)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    modulus: int = MODULUS,
) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``."""
    group = ["n_bytes", "fingerprint"]
    rows = stored(fingerprints(docs, id_col, text_col, chunk_chars, modulus), "fingerprints")
    shared = rows.groupBy(*group).count().filter("count > 1").drop("count")
    members = stored(rows.join(shared, group, "left_semi").select("id", *group).distinct(), "equal-fingerprints")
    ids = members.filter("id is not null")

    # equal fingerprints: one row per chunk and distinct content, combined before the shuffle
    texts = join_counted(docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("text")), ids, "id", "inner")
    texts = texts.filter(F.octet_length("text") == F.col("n_bytes"))
    chunks = texts.select("id", *group, F.posexplode(chunks_of(F.col("text"), chunk_chars)).alias("k", "chunk"))
    contents = chunks.groupBy(*group, "k", "chunk").agg(F.min("id").alias("first"))
    collided = stored(
        contents.groupBy(*group, "k").count().filter("count > 1").select(*group).distinct(), "fingerprint-collisions"
    )
    rows = rows.withColumn("variant", F.lit(""))
    if not collided.isEmpty():
        # different texts with one fingerprint: tell them apart by the content of each of their chunks
        hit = chunks.join(collided, group, "left_semi")
        variants = (
            hit.join(hit.groupBy(*group, "k", "chunk").agg(F.min("id").alias("first")), [*group, "k", "chunk"])
            .groupBy("id", *group)
            .agg(F.to_json(F.array_sort(F.collect_set(F.struct("k", "first")))).alias("variant"))
        )
        rows = rows.drop("variant").join(variants, ["id", *group], "left").fillna("", ["variant"])
    group = [*group, "variant"]
    kept = rows.groupBy(*group).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    kept = stored(kept.withColumn("n", F.col("group_size")), "copy-groups")
    return join_hot(rows, kept, group, "n").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its group of equal texts."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
