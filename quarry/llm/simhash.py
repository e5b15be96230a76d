"""Near copies by similarity hashes, found by an exact comparison of tiles.

The fingerprint of a text has 64 bits, each decided by the majority of its word shingles' hashes, so texts with most shingles
in common differ in few bits. All fingerprints are compared with each other, a tile of them against another at a time:
exclusive or, then counted bits.

Two fingerprints within ``radius`` bits have population counts that differ by ``radius`` at most. That also holds for the
counts of their four quarters taken together. Fingerprints of equal counts make up a tile, and only pairs of tiles whose
counts are that close are formed; all others are skipped unseen. Equal fingerprints are compared once, whatever their number.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import join_hot, read_table, stored
from quarry.llm.components import components

BYTES_AT_ONCE = 1 << 20
SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = re.compile(rb"[\x20\x09-\x0D]")
QUARTERS = (0, 16, 32, 48)
TILE_ROWS = 1024  # a larger tile is cut into parts of about this size
ROWS_AT_ONCE = 256


def fingerprint(text: str | None, words: int) -> int:
    """The 64 majority bits of the hashes of all ``words``-word shingles, repeats included.

    Words are runs of characters other than ``[ \\t-\\r]`` with A-Z lower-cased. A text of fewer words is one shingle, and
    one without words has the fingerprint 0.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    ones, n, seen, before, at = np.zeros(64, np.int64), 0, 0, [], 0
    while at < len(data):
        gap = SPACE.search(data, at + BYTES_AT_ONCE)
        end = gap.end() if gap else len(data)
        found = data[at:end].translate(LOWER).split()
        seen += len(found)
        found = before + found
        if end == len(data) and 0 < seen < words:
            shingles = [b" ".join(found)]
        else:
            shingles = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        n += len(hashes)
        before, at = found[len(found) - words + 1 :] if len(found) >= words else found, end
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col)).mapInArrow(hashed, "id bigint, fingerprint bigint")


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as those from ``a`` to ``b``: one from the smallest of each group to every other."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[label[other]], nodes[other]


def near_fingerprints(found: DataFrame, radius: int) -> DataFrame:
    """``(a, b)`` links that connect the distinct values of ``found.fingerprint`` as those within ``radius`` bits of each other do."""
    # a tile's number has five bits for the count of each quarter, moved up so that no difference borrows from the next
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", shift).bitwiseAND(0xFFFF)) + radius for shift in QUARTERS]
    tile = sum((q * 32**k for k, q in enumerate(quarter[1:], 1)), quarter[0]).cast("bigint")
    steps = [d for d in itertools.product(range(-radius, radius + 1), repeat=len(QUARTERS)) if sum(map(abs, d)) <= radius]
    steps = [sum(x * 32**k for k, x in enumerate(d)) for d in steps]

    tiled = found.select("fingerprint", tile.alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))  # 17**4 rows at most
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiles = tiled.join(F.broadcast(sizes), "tile").groupBy("tile", part.alias("part")).agg(F.collect_list("fingerprint").alias("members"))
    tiles = stored(tiles, "tiles")
    near = F.explode(F.array(*(F.lit(s).cast("bigint") for s in steps if s >= 0)))
    others = tiles.select(F.col("tile").alias("other"), F.col("part").alias("other_part"), F.col("members").alias("others"))
    pairs = tiles.select("*", near.alias("step")).withColumn("other", F.col("tile") + F.col("step")).join(others, "other")
    pairs = pairs.filter("step > 0 or part <= other_part").select("members", "others")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for members, others in zip(batch.column(0), batch.column(1), strict=True):
                members, others = members.values.to_numpy(), others.values.to_numpy()
                for at in range(0, len(members), ROWS_AT_ONCE):
                    rows = members[at : at + ROWS_AT_ONCE]
                    i, j = np.nonzero(np.bitwise_count((rows[:, None] ^ others).view(np.uint64)) <= radius)
                    if len(i):
                        a, b = stars(rows[i], others[j])
                        left.append(a)
                        right.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, radius: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row: its fingerprint as 16 hexadecimal digits, and the smallest id that is reached
    by links between fingerprints that differ in ``radius`` bits or fewer.

    NULL and texts without words have the fingerprint 0, which is linked like any other. Rows that repeat an id are each
    linked by their own text; rows without an id are linked too, but name a component only if it has no id at all, by NULL.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must be from 0 to 7")
    rows = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    found = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    roots = components(near_fingerprints(found, radius)).select(F.col("node").alias("fingerprint"), "root")
    found = stored(found.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "linked-fingerprints")
    least = stored(found.groupBy("root").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("n_members")), "components")
    groups = stored(join_hot(found.select("root", "fingerprint", "n"), least, ["root"], "n_members").drop("root"), "fingerprint-groups")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return join_hot(rows, groups, ["fingerprint"], "n").select(F.col("id").alias(id_col), digits, "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, fingerprints within two bits."""
    return near_copies(read_table(spark, data_dir, "documents"), words=3, radius=2)
