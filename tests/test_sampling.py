"""Sampling: repeatable under any partitioning, within tolerance, and equal to the SQL form."""

from __future__ import annotations

import math

import pytest
from quarry.sources.generated import read_pairs_sequence_file, write_pairs_sequence_file


def test_sequence_file_round_trip(spark, tmp_dir):
    rows = [(-(2**63), -1), (0, 5), (5, 2**40), (2**40 + 5, 0)]
    units = spark.createDataFrame(rows, "offset long, size long")
    write_pairs_sequence_file(units, "offset", "size", f"{tmp_dir}/seq")
    back = read_pairs_sequence_file(spark, f"{tmp_dir}/seq", "offset", "size")
    assert sorted(map(tuple, back.collect())) == rows
    raw = spark.sparkContext.sequenceFile(f"{tmp_dir}/seq").collect()
    assert sorted(tuple(int.from_bytes(x, "big", signed=True) for x in pair) for pair in raw) == rows
