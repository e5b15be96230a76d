"""Documents linked by the Jaccard similarity of their word n-grams, as a blocked sparse product.

Documents are the rows and n-grams the columns of a sparse incidence matrix; its product with its own
transpose holds the overlap of every pair. Most of that product is never formed:

1. Two rows of the similarity ``t`` have at least ``t`` times the larger row's columns in common. With
   the columns of each row ordered from rare to frequent, they then share one of the first
   ``1 - t`` of both. Only rows that share such a column can be linked. A passage that many documents
   share is frequent, so it comes after their own words and brings them together only where it is most of both.
   The order comes from counts over all rows, in counters of a fixed number that shingles share; how well
   they tell shingles apart decides the work, never the result.
2. Of the rows that share such a column, most are still far apart. Each row has a sketch of ``SKETCH_BITS`` bits that bounds
   from above what two rows have in common. Only pairs that the sizes and sketches leave open are joined into clusters. So a cluster
   holds near copies, however many rows there are, and no chain of shared columns brings unlike documents together.
3. Within a cluster the product is computed tile by tile: a dense block of rows times another, adding up overlaps over the
   columns, with pairs below the size-derived bound discarded. A large cluster is spread over many tasks, one
   per tile, and a tile returns at most one link per row, not all its pairs.
4. The links' connected components are the result.

Identical sets are one row of the matrix, whatever their number. Sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import discard, join_counted, join_hot, read_table, stored
from quarry.llm.components import components
from quarry.llm.wordhash import mix, shingle_hashes, text_bytes, word_hashes

TILE_ROWS = 512
COLUMNS_AT_ONCE = 4096
CELLS = 1 << 25  # counters of shingles, a byte each: what a task and a broadcast hold
CELL_SHIFT = np.uint64(64 - 25)
SLICE = 1 << 14
SKETCH_BITS = 1024
MOST_COMPARED = 8192  # sets of one key that are compared by their sketches; more are left to the tiles


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, a few texts in memory at a time."""
    sizes = np.cumsum(np.diff(text_bytes(texts)[1]))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + (1 << 20))))
        hashes, bounds = shingle_hashes(*word_hashes(*text_bytes(texts[at:end])), words)
        for i in range(end - at):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])
        at = end


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many rows hold each shingle, as ``CELLS`` counters that shingles share by their hash.

    Every counter is at least the number of rows of each of its shingles, up to a ceiling. Tasks send
    their counters in slices, which are added up where they meet.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint8)
        for batch in batches:
            for s in shingle_sets(batch.column(0), words):
                cells, n = np.unique(s >> CELL_SHIFT, return_counts=True)
                counts[cells] = np.minimum(counts[cells] + n, 255)
        slices = counts.reshape(-1, SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        for at in range(0, len(used), 256):
            part = used[at : at + 256]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array([slices[i].tobytes() for i in part], pa.binary())], ["slice", "counts"]
            )

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = sums.setdefault(i, np.zeros(SLICE, np.uint32))
                total += np.frombuffer(counts.as_buffer(), np.uint8)
        levels = [np.ceil(8 * np.log2(np.maximum(total, 1))).astype(np.uint8).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(levels, pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    out = np.zeros((CELLS // SLICE, SLICE), np.uint8)
    for i, levels in texts.select("text").mapInArrow(counted, schema).repartition("slice").mapInArrow(added, schema).collect():
        out[i] = np.frombuffer(levels, np.uint8)
    return out.reshape(-1)


def rare_shingles(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, as many as it takes for any two sets that reach the similarity to share one.

    Linked sets have at least ``percent`` percent of the larger one in common, so the first common shingle in
    the order of rarity comes before that many last ones.
    """
    level = levels[shingles >> CELL_SHIFT]
    rarest = np.argsort((level.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)), kind="stable")
    return shingles[rarest[: len(shingles) - -(-percent * len(shingles) // 100) + 1]]


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of ``SKETCH_BITS`` groups of shingles: whether the set holds an odd number of them.

    Every differing bit of two sketches takes a shingle that only one of the sets has.
    """
    groups = (mix(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(groups, minlength=SKETCH_BITS) & 1).tobytes()


def open_pairs(
    keys: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, crowded: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that join all rows of one key that may be linked; rows are sorted by key and size.

    Each row is compared with the next one, the one after that and so on, until the key ends or the sizes are too far apart. Rows that
    earlier pairs join already are passed over. A ``crowded`` row is joined with its next one if their sizes allow it.
    """
    label, left, right = np.arange(len(keys)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    row, step = np.arange(len(keys)), 1
    while len(row):
        row = row[row + step < len(keys)]
        row = row[(keys[row] == keys[row + step]) & (100 * sizes[row] >= percent * sizes[row + step])]
        a = row[label[row] != label[row + step]]
        b = a + step
        apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        near = crowded[a] | ((100 + percent) * apart <= (100 - percent) * (sizes[a] + sizes[b]))
        a, b = a[near], b[near]
        if len(a):
            left.append(a)
            right.append(b)
            label[np.maximum(label[a], label[b])] = np.minimum(label[a], label[b])
            while (label[label] != label).any():
                label = label[label]
        row, step = row[~crowded[row]], step + 1
    return np.concatenate(left), np.concatenate(right)


def near_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """``(a, b)`` links that join the sets of each key that may be linked, from ``(key, n_shingles, set_id, sketch)`` in order of
    key and size. At most ``MOST_COMPARED`` sets of a key and a batch are held at a time."""

    def joined(rows: pa.Table, crowd: int | None) -> tuple[pa.RecordBatch, int | None]:
        keys, sizes, ids = (rows[c].to_numpy() for c in ("key", "n_shingles", "set_id"))
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(keys), -1)
        _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
        crowded = counts[group] > MOST_COMPARED
        if crowd is not None:
            crowded |= keys == crowd
        a, b = open_pairs(keys, sizes, sketches, crowded, percent)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"]), int(keys[-1]) if crowded[-1] else None

    kept, crowd = None, None  # rows of a key that may go on, and that key if it has too many to compare
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]) if kept is not None else rows
        keys = rows["key"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if len(keys) - last > MOST_COMPARED or keys[-1] == crowd:
            found, crowd = joined(rows, crowd)
            kept = rows.slice(len(keys) - 1)
            yield found
        else:
            kept = rows.slice(last)
            if last:
                found, crowd = joined(rows.slice(0, last), crowd)
                crowd = None
                yield found
    if kept is not None:
        yield joined(kept, crowd)[0]


def linked_rows(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of indices that join the linked sets of one tile, one pair per set at most."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    starts = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(starts) - 1
    shared = np.bincount(column)[column] > 1  # a column with one row adds to no overlap
    row, column = row[shared], column[shared]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(column, [at, at + COLUMNS_AT_ONCE])
        block = np.zeros((len(sets), COLUMNS_AT_ONCE if len(sets) > 64 else int(column[hi - 1]) - at + 1), np.float32)
        block[row[lo:hi], column[lo:hi] - at] = 1
        overlap += block @ block.T
    shared_of = overlap.astype(np.int64)
    linked = 100 * shared_of >= percent * (sizes[:, None] + sizes[None, :] - shared_of)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(axis=1)
        if (least == label).all():
            break
        label = least
    other = np.flatnonzero(label != np.arange(len(sets)))
    return label[other], other


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row: the size of its set of ``words``-word shingles
    and the smallest id that links of at least ``percent`` percent similarity reach.

    Words are runs of characters other than ``[ \\t-\\r]`` with A-Z lower-cased. A text of fewer words is
    one shingle; NULL and texts without words have no shingle and are linked with nothing. Rows with
    equal ids are linked only by their texts. A row without an id joins the component of a row with the same
    shingles, and is linked with nothing if there is none.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(shingle_counts(texts, words))

    def named(s: np.ndarray) -> int | None:
        return int((mix(s).sum(dtype=np.uint64) + np.uint64(len(s))).view(np.int64)) if len(s) else None

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, set_id, keys, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                size.append(len(s))
                set_id.append(named(s))
                keys.append(rare_shingles(s, levels.value, percent).view(np.int64))
                sketches.append(sketch(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(set_id, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "set_id", "keys", "sketch"],
            )

    rows = stored(
        texts.mapInArrow(keyed, "id bigint, n_shingles bigint, set_id bigint, keys array<bigint>, sketch binary"), "shingle-keys"
    )

    # keys of at least two different sets; near copies share many keys, and of all keys with the same holders one is enough
    postings = rows.select("set_id", "n_shingles", F.explode("keys").alias("key"))
    holder = F.shiftrightunsigned("set_id", 24)  # set ids are hashes, and sums of 40 bits can't overflow
    shared = postings.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.count(F.lit(1)).alias("n"), F.sum(holder).alias("all"))
    shared = stored(shared.filter("a != b").groupBy("a", "b", "n", "all").agg(F.min("key").alias("key")).select("key"), "shared-keys")
    # copies of a set are one row, and only sets with such a key need their sketch
    holders = stored(join_counted(postings, shared, "key", "inner").distinct(), "shared-postings")
    sketches = rows.filter("set_id is not null").select("set_id", "sketch").dropDuplicates(["set_id"])
    ordered = holders.join(sketches, "set_id").select("key", "n_shingles", "set_id", "sketch").repartition("key").sortWithinPartitions("key", "n_shingles")
    near = ordered.mapInArrow(lambda batches: near_sets(batches, percent), "a bigint, b bigint")
    clusters = stored(components(near).select(F.col("root").alias("cluster"), F.col("node").alias("set_id")), "clusters")
    discard(shared)
    discard(holders)

    # tiles: a cluster of up to TILE_ROWS sets is one, a larger one has a tile for each pair of its parts;
    # small clusters share a task's batch
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    chosen = rows.filter("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"))
    members = stored(
        clusters.join(sizes, "cluster").join(chosen, "set_id").select("id", "set_id", "cluster", "parts", part.alias("part")),
        "cluster-members",
    )
    n_packs = max(1, members.filter("parts = 1").count() // (2 * TILE_ROWS))
    small = F.col("parts") == 1
    tiles = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
        lambda k: F.struct(F.least("part", k).alias("i"), F.greatest("part", k).alias("j")),
    )

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(named, sets), pa.int64()), pa.array((s.view(np.int64) for s in sets), pa.list_(pa.int64()))],
                ["id", "set_id", "shingles"],
            )

    # an id may stand at several texts, so ids only choose the texts to read and the sets themselves are joined
    incidence = join_counted(texts, members.select("id"), "id", "left_semi").mapInArrow(with_sets, "id bigint, set_id bigint, shingles array<bigint>")
    incidence = join_counted(incidence, members, ["id", "set_id"], "inner")
    incidence = incidence.select(
        "set_id", "cluster", "shingles", F.explode(tiles).alias("tile"),
        F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(n_packs))).otherwise(F.col("cluster")).alias("pack"),
    )

    def tile_links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        rows = rows.drop_duplicates(["cluster", "set_id"])
        for _, group in rows.groupby("cluster", sort=False):
            ids = group["set_id"].to_numpy()
            left, right = linked_rows([np.asarray(s, np.int64) for s in group["shingles"]], percent)
            a.append(ids[left])
            b.append(ids[right])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    links = incidence.groupBy("pack", "tile").applyInPandas(tile_links, "a bigint, b bigint")
    roots = stored(components(links), "components")
    # one row a set first, so that neither many copies nor a large component meet in one task
    sets = rows.filter("set_id is not null").groupBy("set_id").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n_rows"))
    sets = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", F.coalesce("root", "set_id"))
    sets = stored(sets.drop("root"), "linked-sets")
    least = stored(sets.groupBy("group").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("n_sets")), "groups")
    sets = stored(join_hot(sets.drop("least"), least, ["group"], "n_sets").drop("group"), "grouped-sets")
    return join_hot(rows.select("id", "n_shingles", "set_id"), sets, ["set_id"], "n_rows").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity 0.9 or more."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
