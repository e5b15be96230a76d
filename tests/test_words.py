"""Word counts against a Python brute force, on made-up text and on the sf0.01 books."""

from __future__ import annotations

import collections
import re

import pyarrow.parquet as pq
import pytest
from quarry.plans import words


@pytest.fixture(scope="module")
def bodies(sf001):
    return pq.read_table(f"{sf001}/book_texts.parquet").to_pandas()


def counts(tok, texts):
    c = collections.Counter()
    for t in texts:
        c.update(tok(t))
    return dict(c)


def test_line_offsets(spark, sf001, bodies):
    from quarry.operators.lines import line_offsets

    files = spark.createDataFrame([("a", "ab\r\nż\n\nlast"), ("b", ""), ("c", "x\r\ry\n")], "path string, body string")
    got = sorted((r.path, r.offset, r.line) for r in line_offsets(files).collect())
    assert got == [("a", 0, "ab"), ("a", 4, "ż"), ("a", 7, ""), ("a", 8, "last"), ("c", 0, "x"), ("c", 2, ""), ("c", 3, "y")]
    assert words.line_offsets(spark, sf001).count() == sum(
        len(re.findall(r"\r\n|\r|\n", b)) + (0 if b == "" or b[-1] in "\r\n" else 1) for b in bodies.body
    )


def test_lines_of_many_files_are_returned_a_few_at_a_time():
    import pyarrow as pa

    from quarry.operators import lines

    files = pa.record_batch({"path": ["a", "b", "c"], "body": ["ab\r\nż\n\nlast" * 5000, None, "x" * 100 + "\n"]})
    found = list(lines.line_batches(iter([files])))
    assert max(map(len, found)) <= lines.LINES_AT_ONCE and len(found) > 1
    rows = [tuple(r.values()) for batch in found for r in batch.to_pylist()]
    assert rows[:4] == [("a", 0, "ab"), ("a", 4, "ż"), ("a", 7, ""), ("a", 8, "lastab")]
    assert len(rows) == 15_002 and rows[-1] == ("c", 0, "x" * 100)
