from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from quarry.llm import pieces
from quarry.llm.pieces import Vocabulary, encode_texts, encoded_documents

# made-up texts: runs of spaces, literal markers, control and rare characters
ODD = ["", " ", "   a", "a  b ", "▁x ▁", "\x00\n\t", "é é", "𝄞𝄞 日本", "a" * 3000, "!" * 50 + " x", "The end and, often."]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def best_total(model, text: str) -> float:
    """The highest total score of any split, by a plain search over all positions."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model)
    known = {sp.id_to_piece(i).replace("▁", " "): sp.get_score(i) for i in range(259, sp.get_piece_size())}
    text = f" {text}" if text else ""
    best = [0.0] + [-1e18] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - 16), end):
            piece = text[start:end]
            score = known.get(piece, min(known.values()) - 10 if len(piece) == 1 else None)
            if score is not None:
                best[end] = max(best[end], best[start] + score)
    return best[-1]


def test_split_has_the_best_score(model):
    vocabulary = Vocabulary.load(model)
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("the ndigaoé, 𝄞") for _ in range(rng.randrange(60))) for _ in range(200)]
    fallback = set(vocabulary.byte_ids.tolist())
    for text, ids in zip(texts, encode_texts(vocabulary, pa.array(texts)).to_pylist(), strict=True):
        total, rest = 0.0, 0
        for i in ids:  # the bytes of one character share one score
            if i not in fallback:
                total += vocabulary.scores[i]
            elif rest == 0:
                total += vocabulary.unknown_score
                byte = vocabulary.byte_ids.tolist().index(i)
                rest = 0 if byte < 0xC0 else 1 if byte < 0xE0 else 2 if byte < 0xF0 else 3
            else:
                rest -= 1
        assert total == pytest.approx(best_total(model, text)), text


def test_round_trip(make_docs, model):
    pairs = [*enumerate(ODD), (20, None), (1, "again"), (None, "no id")]
    rows = encoded_documents(make_docs(pairs), model).collect()
    assert sorted(((r.doc_id, r.decoded) for r in rows), key=repr) == sorted(pairs, key=repr)
    assert all(r.n_tokens == len(r.ids or []) for r in rows)
    assert encoded_documents(make_docs([]), model).collect() == []


def test_long_texts_are_cut_without_a_trace(model, monkeypatch):
    vocabulary = Vocabulary.load(model)
    texts = pa.array(["The end and, often. " * 300, None, "", "x" * 500 + "  y", " ", "é à  " * 200, "last"])
    whole = encode_texts(vocabulary, texts)
    monkeypatch.setattr(pieces, "STRETCH_BYTES", 50)
    assert encode_texts(vocabulary, texts).equals(whole)
    assert pieces.decode_texts(vocabulary, whole).to_pylist() == texts.to_pylist()


def test_many_texts_are_returned_a_few_at_a_time(model, monkeypatch):
    vocabulary = Vocabulary.load(model)
    texts = [None, *ODD, *(f"text {i} of many" for i in range(200)), None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    monkeypatch.setattr(pieces, "STRETCH_BYTES", 100)
    parts = list(pieces.encoded_batches(vocabulary, iter([batch])))
    assert max(len(p) for p in parts) < 20
    found = pa.Table.from_batches(parts).to_pydict()
    assert found["id"] == list(range(len(texts))) and found["decoded"] == texts
    assert found["ids"] == encode_texts(vocabulary, pa.array(texts)).to_pylist()
    assert found["n_tokens"] == [len(ids or []) for ids in found["ids"]]
