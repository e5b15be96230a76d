"""Small tables for the text operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def make_docs(spark):
    """Build a ``documents`` table from ``(doc_id, text)`` pairs, dealt over several partitions."""

    def make(pairs, partitions: int = 3):
        rows = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)

    return make
