"""SentencePiece encoding and decoding: the best-scoring split of a text into vocabulary pieces.

The vocabulary is a double-array trie over UTF-8 bytes. All positions of many words walk it at once,
which gives every piece that fits anywhere; a Viterbi pass then picks the pieces of the highest total
score. A character that no piece starts with falls back to the pieces of its bytes.

White space is part of the pieces: ``▁`` in a piece stands for a space, and a text is read with one
more space in front. No piece continues behind a space that follows another character, so texts are cut there
and each distinct word of a batch is split once. Decoding joins the pieces' bytes and drops the leading
space; it returns the text exactly, including any literal ``▁``, which is encoded as bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from quarry.llm.common import read_table
from quarry.llm.wordhash import text_bytes

BYTES_AT_ONCE = 1 << 16  # of different words
STRETCH_BYTES = 1 << 20  # of text; bounds the working arrays, not the texts
CHARACTER_BYTES = np.array([1] * 192 + [2] * 32 + [3] * 16 + [4] * 16)  # by first byte


class Trie:
    """Double-array trie: the child of ``node`` for ``byte`` is ``base[node] + byte`` if its ``parent`` is
    ``node``. ``value`` is the number of the piece that ends at a node, or -1."""

    def __init__(self, pieces: dict[bytes, int]):
        keys = sorted(pieces)
        size = 4 * sum(map(len, keys)) + 1024
        self.base, self.parent, self.value = (np.full(size, -1, np.int32) for _ in range(3))
        free, lowest = np.ones(size, bool), 1
        free[0] = False
        todo = [(0, 0, len(keys), 0)]
        while todo:
            node, lo, hi, depth = todo.pop()
            if len(keys[lo]) == depth:
                self.value[node] = pieces[keys[lo]]
                lo += 1
            if lo == hi:
                continue
            cuts, byte = [lo], [keys[lo][depth]]
            for k in range(lo + 1, hi):
                if keys[k][depth] != byte[-1]:
                    cuts.append(k)
                    byte.append(keys[k][depth])
            children = np.array(byte)
            at = lowest + int(np.argmax(free[lowest:]))
            lowest = at
            tried = 0
            while at < byte[0] or not free[at - byte[0] + children].all():
                at += 1 + int(np.argmax(free[at + 1 :]))
                tried += 1
            if tried > 50:  # the lowest free slots suit few nodes: leave them
                lowest = at
            self.base[node] = at - byte[0]
            slots = self.base[node] + children
            free[slots] = False
            self.parent[slots] = node
            todo += zip(slots.tolist(), cuts, [*cuts[1:], hi], [depth + 1] * len(cuts), strict=True)
        end = int(np.flatnonzero(~free)[-1]) + 257
        self.base, self.parent, self.value = self.base[:end], self.parent[:end], self.value[:end]


@dataclass
class Vocabulary:
    trie: Trie
    scores: np.ndarray
    byte_ids: np.ndarray  # the piece of each byte
    unknown_score: float
    piece_bytes: np.ndarray  # the bytes of all pieces one after another
    piece_bounds: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read pieces and scores from a SentencePiece model file with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        data = [p.replace("▁", " ").encode() for p in pieces]
        for b, i in enumerate(byte_ids.tolist()):
            data[i] = bytes([b])
        special = {*byte_ids.tolist(), *(i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        words = {data[i]: i for i in range(n) if i not in special}
        if any(b" " in w.lstrip(b" ") for w in words):
            raise ValueError("a piece continues behind a space; texts can't be cut at spaces")
        for i in special - {*byte_ids.tolist()}:
            data[i] = b""
        scores = np.array([model.get_score(i) for i in range(n)], np.float64)
        least = min(scores[i] for i in words.values())
        bounds = np.concatenate([[0], np.cumsum([len(d) for d in data])])
        return cls(Trie(words), scores, byte_ids, least - 10, np.frombuffer(b"".join(data), np.uint8), bounds)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i], starts[i] + 1, ...`` of all runs, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def split_words(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, bounds)`` of the best split of each word; word ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    trie, word = vocabulary.trie, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    whole = characters + CHARACTER_BYTES[data[characters]]
    word_end = offsets[1:][word]

    found, single = [], np.zeros(len(data) + 1, bool)
    start, node, at = characters, np.zeros(len(characters), np.int64), characters
    while len(start):
        child = trie.base[node] + data[at]
        real = (trie.parent[child] == node) & (trie.base[node] >= 0)
        start, node, at = start[real], child[real], at[real] + 1
        ends = trie.value[node] >= 0
        found.append((start[ends], at[ends], trie.value[node[ends]]))
        more = at < word_end[start]
        start, node, at = start[more], node[more], at[more]
    begin, end, piece = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    single[begin[end == begin + CHARACTER_BYTES[data[begin]]]] = True
    missing = ~single[characters]
    begin, end = np.concatenate([begin, characters[missing]]), np.concatenate([end, whole[missing]])
    piece = np.concatenate([piece, np.full(missing.sum(), -1)])
    score = np.where(piece >= 0, vocabulary.scores[piece], vocabulary.unknown_score)

    # best[p]: score of the best split of a word up to p; all words advance together, one byte at a time
    word_start = offsets[word[begin]]
    order = np.lexsort((begin, end, end - word_start))  # of equal scores the longest last piece wins
    begin, end, piece, score, word_start = (x[order] for x in (begin, end, piece, score, word_start))
    best, last = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)
    reach = end - word_start
    steps = np.flatnonzero(np.concatenate([[True], reach[1:] != reach[:-1], [True]])) if len(reach) else []
    for lo, hi in zip(steps[:-1], steps[1:], strict=True):
        total = np.where(begin[lo:hi] == word_start[lo:hi], 0, best[begin[lo:hi]]) + score[lo:hi]
        stop = end[lo:hi]
        first = np.flatnonzero(np.concatenate([[True], stop[1:] != stop[:-1]]))
        most = np.maximum.reduceat(total, first)
        best[stop[first]] = most
        top = np.flatnonzero(total == np.repeat(most, np.diff(np.append(first, hi - lo))))[::-1]
        last[stop[top]] = top + lo
    chosen, at = [np.zeros(0, np.int64)], offsets[1:][np.diff(offsets) > 0]
    while len(at):
        edge = last[at]
        chosen.append(edge)
        at = begin[edge][begin[edge] > word_start[edge]]
    edge = np.concatenate(chosen)
    edge = edge[np.argsort(begin[edge])]
    lengths = np.where(piece[edge] >= 0, 1, end[edge] - begin[edge])
    ids = np.where(np.repeat(piece[edge] >= 0, lengths), np.repeat(piece[edge], lengths), 0)
    places = ragged(begin[edge], lengths)
    fallback = np.repeat(piece[edge] < 0, lengths)
    ids[fallback] = vocabulary.byte_ids[data[places[fallback]]]
    return ids.astype(np.int32), np.searchsorted(places, offsets)


def encode_words(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, counts)`` of the words that begin at ``starts``, each up to the next; the last start ends the last word."""
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts - starts[0]), pa.py_buffer(data[starts[0] : starts[-1]])])
    words = words.dictionary_encode()
    sizes = pc.binary_length(words.dictionary).to_numpy()
    order = np.argsort(sizes, kind="stable")  # words of like length advance together
    parts, counts = [], np.zeros(len(order), np.int64)
    filled = np.cumsum(sizes[order]) // BYTES_AT_ONCE
    for group in np.split(order, np.flatnonzero(np.diff(filled)) + 1):
        ids, bounds = split_words(vocabulary, *text_bytes(words.dictionary.take(pa.array(group)).cast(pa.large_binary()).view(pa.large_string())))
        parts.append(ids)
        counts[group] = np.diff(bounds)
    at = np.zeros(len(order), np.int64)
    at[order] = np.cumsum(counts[order]) - counts[order]
    index = words.indices.to_numpy()
    return np.concatenate(parts)[ragged(at[index], counts[index])], counts[index]


def stretches(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items that hold about ``most`` in all; item ``i`` ends at ``ends[i + 1]``."""
    at = 0
    while at < len(ends) - 1:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + most)))
        end = min(end, len(ends) - 1)
        yield at, end
        at = end


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """The piece ids of each text as a list array, worked out about a megabyte at a time, also within a text."""
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = text_bytes(spaced)
    if not len(data):
        return pa.array([None if t is None else [] for t in texts.to_pylist()], pa.list_(pa.int32()))
    cut = data == 32
    cut[1:] &= data[:-1] != 32
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.append(np.flatnonzero(cut), len(data))
    ids, ends = [], np.zeros(len(offsets), np.int64)  # ends: the number of ids before each text
    inside, total = np.searchsorted(starts, offsets), 0
    for lo, hi in stretches(starts, STRETCH_BYTES):
        found, counts = encode_words(vocabulary, data, starts[lo : hi + 1])
        ids.append(found)
        here = (inside > lo) & (inside <= hi)
        ends[here] = total + np.cumsum(counts)[inside[here] - lo - 1]
        total += len(found)
    ends = np.maximum.accumulate(ends)
    mask = pc.is_null(texts)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)), mask=mask.combine_chunks() if isinstance(texts, pa.ChunkedArray) else mask)


def decode_texts(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """The texts of lists of piece ids."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    flat = ids.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(np.diff(vocabulary.piece_bounds)[flat])])
    data = [np.zeros(0, np.uint8)]
    for lo, hi in stretches(ends, STRETCH_BYTES):
        part = flat[lo:hi]
        data.append(vocabulary.piece_bytes[ragged(vocabulary.piece_bounds[part], np.diff(ends[lo : hi + 1]))])
    data = np.concatenate(data)
    bounds = ends[np.concatenate([[0], np.cumsum(lengths)])]
    # each text starts behind its leading space
    keep = np.ones(len(data), bool)
    keep[bounds[:-1][np.diff(bounds) > 0]] = False
    bounds = np.concatenate([[0], np.cumsum(np.maximum(np.diff(bounds) - 1, 0))])
    texts = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[keep])])
    return pc.if_else(pc.is_null(ids), pa.scalar(None, pa.large_string()), texts).cast(pa.string())


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The piece ids of a text: an empty list for the empty text, NULL for NULL."""
    return F.arrow_udf(lambda texts: encode_texts(vocabulary, texts), "array<int>")(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a list of piece ids."""
    return F.arrow_udf(lambda lists: decode_texts(vocabulary, lists), "string")(ids)


def encoded_batches(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, n_tokens, ids, decoded)`` from ``(id, text)``, returned about every megabyte of text, so that a task holds little at once."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(1))
        for lo, hi in stretches(offsets, STRETCH_BYTES):
            keys, texts = (column.slice(lo, hi - lo) for column in batch.columns)
            ids = encode_texts(vocabulary, texts)
            n_tokens = pc.fill_null(pc.list_value_length(ids), 0)
            yield pa.RecordBatch.from_arrays([keys, n_tokens, ids, decode_texts(vocabulary, ids)], [batch.schema.names[0], "n_tokens", "ids", "decoded"])


def encoded_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids, decoded)`` of every row: its piece ids and the text that they decode to.

    A NULL text has no ids and no decoded text, the empty text has an empty list. Rows are encoded each by itself, so repeated ones,
    those without an id and an empty table need no rule of their own.
    """
    vocabulary = Vocabulary.load(model)
    rows = docs.select(id_col, text_col)
    schema = StructType([rows.schema[0]]).add("n_tokens", IntegerType()).add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return rows.mapInArrow(lambda batches: encoded_batches(vocabulary, batches), schema)


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids, and decoded again."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_documents(read_table(spark, data_dir, "documents"), model)
