"""Hashes of all words of many texts at once, with numpy over an Arrow string buffer.

A word's hash is a polynomial in a fixed odd multiplier over a random value per byte, modulo
2**64. The polynomial of every word comes from one running sum over the buffer, so the cost is a
few array operations per byte and no Python loop per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
SEGMENT = 1 << 18  # bytes handled at once; bounds the working arrays, not the texts

ASCII_SPACE = (9, 10, 11, 12, 13, 32)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0`` to ``base**(n - 1)`` modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalising steps of a common integer hash)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its offsets into them; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: tuple[int, ...] = ASCII_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: the words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""
    hashes, starts = placed_words(data, offsets, separators)
    return hashes, np.searchsorted(starts, offsets)


def placed_words(
    data: np.ndarray, offsets: np.ndarray, separators: tuple[int, ...] = ASCII_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, starts)`` of all words, in order, with the byte where each starts.

    Words are runs of bytes outside ``separators``, with A-Z lower-cased; none crosses a text.
    """
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    hashes, starts_at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    up, down = powers(MULTIPLIER, SEGMENT), powers(INVERSE, SEGMENT)
    at = 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        if end < len(data):  # cut at the last word start, so that no word is split
            gaps = np.flatnonzero(is_separator[data[at:end]])
            text_start = offsets[np.searchsorted(offsets, end, side="right") - 1]
            end = max(at + (int(gaps[-1]) + 1 if len(gaps) else 0), int(text_start))
            if end <= at:  # one word fills the segment: take it whole
                rest = is_separator[data[at:]]
                stop = int(np.argmax(rest)) if rest.any() else len(rest)
                end = min(at + stop, int(offsets[np.searchsorted(offsets, at, side="right")]))
                up, down = powers(MULTIPLIER, end - at), powers(INVERSE, end - at)
        part = data[at:end]
        word = ~is_separator[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first[inner] = word[inner]
        last = word.copy()
        last[:-1] &= ~word[1:] | first[1:]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last)
        sums = np.cumsum(np.where(word, _BYTE_VALUES[lower_ascii(part)] * up[: len(part)], np.uint64(0)), dtype=np.uint64)
        before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
        hashes.append(mix((sums[stop] - before) * down[begin] + (stop - begin).astype(np.uint64)))
        starts_at.append(begin + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts_at)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)`` of the runs of ``size`` words per text, in order, repeats kept.

    A text of fewer words, but not none, has its whole sequence as its one shingle.
    """
    counts = np.diff(bounds)
    out_bounds = np.concatenate([[0], np.cumsum(np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)))])
    text = np.repeat(np.arange(len(counts)), np.diff(out_bounds))
    start = np.arange(out_bounds[-1]) - out_bounds[text] + bounds[text]
    h = np.zeros(len(start), np.uint64)
    for k in range(size):
        inside = start + k < bounds[text + 1]
        word = words[np.minimum(start + k, max(len(words) - 1, 0))]
        h = np.where(inside, mix(h * np.uint64(31) + word), h)
    return h, out_bounds
