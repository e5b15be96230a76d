"""Line-level operators over whole files: byte offsets of lines and first matches per file."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import filter_contains

_BREAK = re.compile(rb"\r\n|\r|\n")
LINES_AT_ONCE = 10_000
BYTES_AT_ONCE = 1 << 20

# Ship this module's functions to Python workers by value, so executors need no copy of the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _spans(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(byte offset, text) of each line of one file's UTF-8 text."""
    start = 0
    for m in _BREAK.finditer(data):
        yield start, data[start : m.start()]
        start = m.end()
    if start < len(data):
        yield start, data[start:]


def line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(path, offset, line)`` from ``(path, body)``, returned every ``LINES_AT_ONCE`` lines or ``BYTES_AT_ONCE`` bytes.

    Spark SQL has no running sum over an array, and a window over exploded lines would shuffle
    every line; this helper does the per-file scan inside the task instead. Beside the files that Spark hands over
    it holds one file and a few lines, however many files there are.
    """
    for batch in batches:
        paths, offsets, lines, size = [], [], [], 0
        for path, body in zip(batch.column(0), batch.column(1), strict=True):
            if not body.is_valid:
                continue
            name = path.as_py()
            for offset, line in _spans(body.as_buffer().to_pybytes()):
                paths.append(name)
                offsets.append(offset)
                lines.append(line)
                size += len(line)
                if len(lines) >= LINES_AT_ONCE or size >= BYTES_AT_ONCE:
                    yield _line_batch(paths, offsets, lines)
                    paths, offsets, lines, size = [], [], [], 0
        yield _line_batch(paths, offsets, lines)


def _line_batch(paths: list, offsets: list[int], lines: list[bytes]) -> pa.RecordBatch:
    text = pa.array(lines, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(offsets, pa.int64()), text], ["path", "offset", "line"])


def line_offsets(files: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """``(path, offset, line)`` for every line of every file.

    Lines end at LF, CR LF or a lone CR; the terminator is not part of the line; a terminator at
    the very end starts no further line; an empty file gives no rows.
    """
    return files.select(F.col(path_col).alias("path"), F.col(body_col)).mapInArrow(line_batches, "path string, offset bigint, line string")


def first_match_per_file(lines: DataFrame, needle: str) -> DataFrame:
    """``(path, line_no, line)``: for each file, its first line holding ``needle``.

    The minimum is a partial aggregate, so each task sends at most one row per file.
    """
    hits = filter_contains(lines, "line", needle)
    first = hits.groupBy("path").agg(F.min(F.struct("line_no", "line")).alias("m"))
    return first.select("path", F.col("m.line_no").alias("line_no"), F.col("m.line").alias("line"))
