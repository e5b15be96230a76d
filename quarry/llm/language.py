"""Language identification by character language models, one per language.

Each model is an interpolated Kneser-Ney model over letters and word boundaries. Its character n-grams are
counted over all training texts by Spark. Letters of most scripts combine in few ways, so the models are mostly
small enough to send to every task. Larger ones stay in Spark's tables, and the texts ask them for the n-grams that
they hold; both ways give the same result. A text gets the language whose model has the lowest cross-entropy per character. Texts that
fit no model as well as nearly all training texts fit theirs are marked as not accepted.

Models in memory are arrays sorted by hash, searched from an index over the leading bits. All languages share one
table for each n-gram length, with one column of log probabilities per language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quarry.llm.common import held_out, read_table, stored
from quarry.llm.wordhash import mix

ORDER = 4
# Models of up to so many n-grams are held in memory, about 100 MB; larger ones stay in tables.
MODEL_GRAMS = 2_000_000
FOUND = "lang_pred string, score double, entropy double, accepted boolean"
CHARACTERS_AT_ONCE = 1 << 20
BOUNDARY, START = 1, 2  # symbols for a run of characters other than letters, and for what is before a text


@functools.lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """The 16-bit symbol of each code point: a letter's lower-case form, else the boundary."""
    table = np.full(0x110000, BOUNDARY, np.uint64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = 3 + (ord(letter.lower()[0]) - 3) % 0xFFFD
    return table


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(grams, text)``: for each letter or boundary, the ``ORDER`` symbols that end there in one
    64-bit number, and the number of its text."""
    joined = "".join(f"{t or ''} " for t in texts)
    symbols = letter_symbols()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    keep = symbols != BOUNDARY
    keep[1:] |= (symbols[:-1] != BOUNDARY) & (text[1:] == text[:-1])
    symbols, text = symbols[keep], text[keep]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    out = symbols.copy()
    for back in range(1, ORDER):
        before = np.concatenate([np.zeros(back, np.uint64), symbols[:-back]])[: len(symbols)]
        out |= np.where(place >= back, before, np.uint64(START)) << np.uint64(16 * back)
    return out, text


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``CHARACTERS_AT_ONCE`` characters, with the place of the first."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE or i + 1 == len(texts):
            yield at, texts[at : i + 1]
            at, size = i + 1, 0


class HashTable:
    """Rows found by their 64-bit keys: keys sorted by hash, with an index over the leading bits."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        hashes = mix(keys)
        order = np.argsort(hashes)
        self.hashes, self.rows = np.append(hashes[order], np.uint64(0)), rows[order]
        self.shift = np.uint64(64 - max(1, int(len(keys) * 4).bit_length()))
        buckets = np.arange(1 << (64 - int(self.shift)), dtype=np.uint64)
        self.first = np.append(np.searchsorted(hashes[order], buckets << self.shift), len(keys)).astype(np.int32)
        self.deepest = int(np.diff(self.first).max(initial=0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row number of each key, or -1."""
        hashes = mix(keys)
        bucket = (hashes >> self.shift).astype(np.int64)
        at, end = self.first[bucket], self.first[bucket + 1]
        found = np.where((at < end) & (self.hashes[at] == hashes), at, -1)
        rest = np.flatnonzero((found < 0) & (at + 1 < end))
        for step in range(1, self.deepest):
            if not len(rest):
                break
            hit = self.hashes[at[rest] + step] == hashes[rest]
            found[rest[hit]] = at[rest[hit]] + step
            rest = rest[~hit & (at[rest] + step + 1 < end[rest])]
        return found


@dataclass
class Models:
    languages: list[str]
    grams: list[HashTable]  # log probabilities of the last symbol, by n-gram length from 1
    contexts: list[HashTable]  # log weights of the shorter n-gram, by the same length
    floor: float  # log probability of a symbol that no language has
    limit: float = float("inf")  # highest accepted cross-entropy

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> Models:
        """Models from the columns ``lang``, ``gram`` and ``n``."""
        languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(np.int64)
        gram, n = counts["gram"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(np.float64)
        levels = []
        for length in range(ORDER, 0, -1):
            levels.append((length, gram, column, n))
            # a shorter n-gram counts the different symbols before it
            shorter = gram & np.uint64((1 << 16 * (length - 1)) - 1)
            pairs, times = np.unique(np.stack([shorter, column.astype(np.uint64)]), axis=1, return_counts=True)
            gram, column, n = pairs[0], pairs[1].astype(np.int64), times.astype(np.float64)
        symbols = len(np.unique(levels[-1][1])) + 1
        floor = -np.log(symbols)
        models = cls(languages, [], [], floor)
        for length, gram, column, n in reversed(levels):
            keys, row = np.unique(gram, return_inverse=True)
            table = np.zeros((len(keys), len(languages)))
            table[row, column] = n
            once, twice = (np.array([max(1, ((n == k) & (column == c)).sum()) for c in range(len(languages))]) for k in (1, 2))
            discount = once / (once + 2 * twice)
            contexts, inside = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, followers = (np.zeros((len(contexts), len(languages))) for _ in range(2))
            np.add.at(total, inside, table)
            np.add.at(followers, inside, table > 0)
            weight = np.where(total > 0, discount * followers / np.maximum(total, 1), 1)
            lower = np.exp(models.log_probabilities(keys & np.uint64((1 << 16 * (length - 1)) - 1), length - 1))
            share = np.maximum(table - discount, 0) / np.maximum(total, 1)[inside] + weight[inside] * lower
            models.grams.append(HashTable(keys, np.log(share).astype(np.float32)))
            models.contexts.append(HashTable(contexts, np.log(weight).astype(np.float32)))
        return models

    def log_probabilities(self, keys: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last symbol in each language."""
        out = np.zeros((len(keys), len(self.languages)), np.float32)
        if length == 0:
            return out + np.float32(self.floor)
        found = self.grams[length - 1].find(keys)
        known = found >= 0
        if known.all():
            return self.grams[length - 1].rows[found]
        out[known] = self.grams[length - 1].rows[found[known]]
        missing = keys[~known]
        context = self.contexts[length - 1].find(missing >> np.uint64(16))
        weight = np.where(context[:, None] >= 0, self.contexts[length - 1].rows[context], 0)
        out[~known] = weight + self.log_probabilities(missing & np.uint64((1 << 16 * (length - 1)) - 1), length - 1)
        return out

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Cross-entropy per character of each text under each model; NaN for a text without letters."""
        out = np.full((len(texts), len(self.languages)), np.nan)
        for at, part in slices(texts):
            keys, text = grams(part)
            if len(keys):
                first = np.flatnonzero(np.diff(text, prepend=-1))
                sums = np.add.reduceat(self.log_probabilities(keys), first, axis=0, dtype=np.float64)
                out[at + text[first]] = -sums / np.diff(np.append(first, len(text)))[:, None]
        return out


def gram_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, gram, n)`` over all texts with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for lang, group in rows.groupby("lang"):
                for _, part in slices(group["text"].tolist()):
                    keys, n = np.unique(grams(part)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text is not null")
    return rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class ModelTables:
    """The same models as ``Models`` for any number of n-grams, in stored tables."""

    languages: list[str]
    levels: list[tuple[DataFrame, DataFrame, DataFrame]]  # n-grams, contexts and discounts, by n-gram length from 1
    floor: float
    limit: float = float("inf")

    @classmethod
    def fit(cls, counts: DataFrame) -> ModelTables:
        """Models from a stored table of ``lang``, ``gram`` and ``n``."""
        levels = []
        for length in range(ORDER, 0, -1):
            once, twice = (F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2))
            discounts = stored(counts.groupBy("lang").agg((once / (once + 2 * twice)).alias("discount")), "gram-discounts")
            contexts = counts.groupBy("lang", F.shiftrightunsigned("gram", 16).alias("context"))
            contexts = stored(contexts.agg(F.sum("n").alias("total"), F.count("n").alias("followers")), "gram-contexts")
            levels.insert(0, (counts, contexts, discounts))
            if length > 1:
                # a shorter n-gram counts the different symbols before it
                shorter = F.col("gram").bitwiseAND((1 << 16 * (length - 1)) - 1)
                counts = stored(counts.groupBy("lang", shorter.alias("gram")).agg(F.count("n").alias("n")), "shorter-grams")
        languages = sorted(row.lang for row in levels[0][2].collect())
        return cls(languages, levels, -float(np.log(counts.select("gram").distinct().count() + 1)))

    def log_probabilities(self, asked: DataFrame) -> DataFrame:
        """``(gram, logs)`` for every different ``gram`` of ``asked``: the log probability of its last symbol in each language."""
        lower = None
        for length, (counts, contexts, discounts) in enumerate(self.levels, 1):
            gram = F.col("gram") if length == ORDER else F.col("gram").bitwiseAND((1 << 16 * length) - 1)
            keys = asked.select(gram.alias("gram")).distinct().crossJoin(F.broadcast(discounts))
            keys = keys.withColumn("context", F.shiftrightunsigned("gram", 16)).join(counts, ["lang", "gram"], "left")
            keys = keys.join(contexts, ["lang", "context"], "left")
            if lower is None:
                keys = keys.withColumn("lower", F.lit(float(np.exp(self.floor))))
            else:
                keys = keys.withColumn("shorter", F.col("gram").bitwiseAND((1 << 16 * (length - 1)) - 1))
                keys = keys.join(lower.select("lang", F.col("gram").alias("shorter"), F.col("share").alias("lower")), ["lang", "shorter"])
            own = F.greatest(F.coalesce("n", F.lit(0)) - F.col("discount"), F.lit(0.0)) / F.coalesce("total", F.lit(1))
            weight = F.coalesce(F.col("discount") * F.col("followers") / F.col("total"), F.lit(1.0))
            lower = stored(keys.select("lang", "gram", (own + weight * F.col("lower")).alias("share")), "gram-shares")
        logs = F.array_sort(F.collect_list(F.struct("lang", F.log("share").cast("float").alias("log"))))
        return lower.groupBy("gram").agg(logs["log"].alias("logs"))

    def identify(self, docs: DataFrame) -> DataFrame:
        """``(kept, found)`` for every row of ``(kept, text)``. Texts are taken in blocks, and a block asks once for each of
        its n-grams."""

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first, size = TaskContext.get().partitionId() << 32, 0
            for batch in batches:
                ends = size + np.cumsum([len(t or "") for t in batch.column(1).to_pylist()], dtype=np.int64)
                size = int(ends[-1]) if len(ends) else size
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + ends // CHARACTERS_AT_ONCE)], ["kept", "text", "block"])

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = pd.DataFrame({"block": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
                for block, group in rows.groupby("block"):
                    for _, part in slices(group["text"].tolist()):
                        keys = np.unique(grams(part)[0]).view(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block, np.int64)), pa.array(keys)], ["block", "gram"])

        languages, floor, limit = self.languages, self.floor, self.limit

        def answer(texts: pa.Table, told: pa.Table) -> pa.Table:
            logs = told["logs"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(languages))
            table = HashTable(told["gram"].to_numpy().view(np.uint64), logs)
            models = Models(languages, [table] * ORDER, [], floor, limit)  # only whole n-grams are looked up, and all are there
            return pa.table({"kept": texts["kept"], "found": judged(models, texts["text"].to_pylist())})

        rows = stored(docs.mapInArrow(dealt, StructType([*docs.schema.fields]).add("block", LongType())), "text-blocks")
        asked = stored(rows.select("block", "text").mapInArrow(ask, "block bigint, gram bigint").distinct(), "asked-grams")
        told = asked.join(self.log_probabilities(asked), "gram")
        schema = StructType([docs.schema["kept"]]).add("found", StructType.fromDDL(FOUND))
        return rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(answer, schema)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Models | ModelTables | None:
    """Models of all languages of ``docs``, or None if no text has a language and a letter."""
    counts = stored(gram_counts(docs, text_col, lang_col), "language-grams")
    size = counts.count()
    if not size:
        return None
    models = Models.fit(counts.toPandas()) if size <= MODEL_GRAMS else ModelTables.fit(counts)
    # entropies in steps of 0.0001, so that the percentile of any number of texts comes from a short table
    fits = identify(docs, models, [lang_col], text_col).filter("entropy is not null").groupBy(F.round("entropy", 4).alias("entropy")).count()
    fits = fits.agg(F.percentile("entropy", 0.995, F.col("count"))).first()[0]
    models.limit = 1.1 * fits if fits is not None else models.limit
    return models


def judged(models: Models | None, texts: list[str | None]) -> pa.StructArray:
    """The columns ``FOUND`` of each text."""
    found = models.entropies(texts) if models else np.full((len(texts), 1), np.nan)
    none = np.isnan(found[:, 0])
    found[none] = 0
    least = found.min(axis=1)
    score = 1 / np.exp(10 * (least[:, None] - found)).sum(axis=1)
    names = [None if n else models.languages[k] for n, k in zip(none, found.argmin(axis=1), strict=True)]
    return pa.StructArray.from_arrays(
        [
            pa.array([n or "und" for n in names], pa.string()),
            pa.array(np.where(none, 0.0, score)),
            pa.array(least, mask=none),
            pa.array(~none & (least <= (models.limit if models else 0))),
        ],
        ["lang_pred", "score", "entropy", "accepted"],
    )


def identify(docs: DataFrame, models: Models | ModelTables | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` (0 to 1: the best language's share when all are weighted by
    their fit), ``entropy`` and ``accepted``. NULL and texts without letters are ``und`` with a score of 0, as is
    everything if there are no models. Of equally good languages the first by name wins."""
    if isinstance(models, ModelTables):
        return models.identify(docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))).select("kept.*", "found.*")
    judge = F.arrow_udf(lambda texts: judged(models, texts.to_pylist()), FOUND)
    return docs.select(*keep, judge(F.col(text_col)).alias("_found")).select(*keep, "_found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that state it."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 5, 0))
    return identify(docs, train(docs.filter("not held_out")), ["doc_id", "held_out"])
