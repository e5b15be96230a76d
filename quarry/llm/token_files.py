"""Token ids of a whole corpus in flat binary files that a trainer can memory-map.

``write_tokens`` encodes documents in ascending order of their ids and writes one shard per task:

* ``NAME.bin``: the ids of all its documents, end id included, as unsigned little-endian integers of 16
  bits, or of 32 if the vocabulary needs them;
* ``NAME.idx``: signed 64-bit offsets into them, one per document and one for the end;
* ``NAME.ids``: the documents' own ids, signed 64-bit (the smallest such number for none).

A table of shards lists them in order. Each shard's base, the number of ids in all shards before it, is
the prefix sum of their lengths, so no task needs to know another's. Files carry the number of the task
attempt that wrote them and count only if the table lists them: a task that is lost and run again
leaves nothing to mend.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_table, stored
from quarry.session import new_output_dir

CACHED_WORDS = 1_000_000
SENTENCE_MARKS = ".,!?;:"
WORDS_AT_ONCE = 500
NO_ID = -(1 << 63)
SHARDS = "shard bigint, path string, width int, n_docs bigint, n_tokens bigint"


class Encoder:
    """A tokenizer's ids for batches of texts.

    With ``by_word``, texts are cut at ASCII white space and each distinct word is encoded once, whatever its
    case and the marks behind it. That gives the same ids if the tokenizer drops white space, lower-cases, and keeps
    letters and digits apart from other characters.
    """

    def __init__(self, path: str, by_word: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.by_word = by_word
        self.known: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab().items() if suffix else ()
        self.word_ends = {i for token, i in vocabulary if token.endswith(suffix)}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        code = "H" if self.width == 2 else "I"
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array(code, found.ids).tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids. Words of letters alone are encoded many at a time and told apart by
        the ids that end a word, if the vocabulary marks them."""
        code = "H" if self.width == 2 else "I"
        letters = [w for w in words if self.word_ends and w.isalpha()]
        groups = [letters[at : at + WORDS_AT_ONCE] for at in range(0, len(letters), WORDS_AT_ONCE)]
        rest = [w for w in words if not (self.word_ends and w.isalpha())]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = array(code, found.ids)
            ends = [0, *(k for k, i in enumerate(ids, 1) if i in self.word_ends)]
            if len(ends) == len(group) + 1:
                yield from zip(group, [ids[a:b].tobytes() for a, b in itertools.pairwise(ends)], strict=True)
            else:
                rest += group
        yield from zip(rest, self._encode(rest), strict=True)

    @staticmethod
    def _parted(word: str) -> tuple[str, str]:
        """The word and the marks behind it. A '<' may start a special token, whose case counts."""
        if word.isascii() and "<" not in word:
            word = word.lower()
        stem = word.rstrip(SENTENCE_MARKS)
        # a letter whose lower-case form ends in a combining mark, such as İ, belongs with the marks behind it
        return (stem, word[len(stem) :]) if stem and stem[-1].lower()[-1].isalnum() else (word, "")

    def __call__(self, texts: pa.Array) -> list[bytes]:
        texts = texts.fill_null("")
        if not self.by_word:
            return list(self._encode(texts.to_pylist()))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        parted = [self._parted(w) for w in distinct]
        new = list({w for pair in parted for w in pair} - self.known.keys())
        self.known.update(self._encode_words(new))
        ids = [self.known[word] + self.known[marks] for word, marks in parted]
        index = words.indices.to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)).tolist()
        return [b"".join([ids[k] for k in index[a:b]]) for a, b in itertools.pairwise([0, *ends])]


@functools.lru_cache(maxsize=2)
def encoder(path: str, by_word: bool) -> Encoder:
    return Encoder(path, by_word)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that Spark also understands, and the path on it."""
    if re.match(r"file:|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def write_tokens(
    docs: DataFrame, out_dir: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", by_word: bool = False
) -> DataFrame:
    """Write the token files of ``docs`` to ``out_dir``, a new folder that all executors share, and return the
    table of shards: ``shard, path, width, n_docs, n_tokens, base``.

    ``tokenizer`` is the path of a tokenizer file on every machine. NULL texts count as empty and so
    have the end id alone. Rows without an id come first; rows with equal ids are ordered by text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer, by_word), TaskContext.get()
        end = end_id.to_bytes(encode.width, "little")
        lengths, ids = [0], []
        files, folder = file_system(out_dir)
        files.create_dir(folder, recursive=True)
        name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}"
        with files.open_output_stream(f"{folder}/{name}.bin") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 2000):
                    part = batch.slice(at, 2000)
                    for tokens in encode(part.column(1)):
                        out.write(tokens + end)
                        lengths.append(len(tokens) // encode.width + 1)
                    ids.append(part.column(0).fill_null(NO_ID).to_numpy())
        offsets = np.cumsum(lengths, dtype="<i8")
        for ending, values in (("idx", offsets), ("ids", np.concatenate(ids or [[]]).astype("<i8"))):
            with files.open_output_stream(f"{folder}/{name}.{ending}") as out:
                out.write(values.tobytes())
        row = {"shard": task.partitionId(), "path": f"{out_dir}/{name}", "width": encode.width}
        row |= {"n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1])}
        schema = pa.schema([("shard", pa.int64()), ("path", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
        yield pa.RecordBatch.from_pylist([row], schema)

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    shards = stored(ordered.mapInArrow(write, SHARDS), "token-shards").filter("n_docs > 0")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a few numbers per shard
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(shards: DataFrame, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document in the files, and its ``ids`` if asked for.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its ids as 32-bit
    little-endian integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            files, path = file_system(row["path"])
            opened = pa.memory_map if isinstance(files, fs.LocalFileSystem) else files.open_input_file
            with opened(f"{path}.bin") as data, opened(f"{path}.idx") as index, opened(f"{path}.ids") as names:
                offsets, ids = np.frombuffer(index.read(), "<i8"), np.frombuffer(names.read(), "<i8")
                for at in range(0, row["n_docs"], 1000):
                    bounds = offsets[at : at + 1001]
                    flat = data.read_at(int(bounds[-1] - bounds[0]) * row["width"], int(bounds[0]) * row["width"])
                    flat = np.frombuffer(flat, f"<u{row['width']}").astype("<u4")
                    spans = list(itertools.pairwise((bounds - bounds[0]).tolist()))
                    found = ids[at : at + 1000]
                    columns = {
                        id_col: pa.array(found, mask=found == NO_ID),
                        "start": pa.array(bounds[:-1] + row["base"]),
                        "n_tokens": pa.array(np.diff(bounds)),
                        "ids_crc32": pa.array([zlib.crc32(flat[a:b]) for a, b in spans], pa.int64()),
                    }
                    if with_ids:
                        columns["ids"] = pa.array([flat[a:b].astype(np.int32) for a, b in spans], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(columns)

    schema = f"{id_col} bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return shards.repartition(max(1, shards.count())).mapInArrow(read, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token files of every document, read back. The tokenizer drops white space and its id 1 ends a document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out_dir = new_output_dir(spark, "tokens")
    return read_tokens(write_tokens(read_table(spark, data_dir, "documents"), out_dir, tokenizer, end_id=1, by_word=True))
