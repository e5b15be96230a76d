from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from quarry.llm.token_files import read_tokens, write_tokens

# made-up texts with odd white space, special strings and combining marks
TEXTS = ["Hello  wörld's\tend", "", None, "a b c", "<|endoftext|> x<|startoftext|>y", "ΣΟΦΊΑ İx 12 34", "GİBİ. İ! Gİ, x", "é ́e", "'S 't", "日本語 テキスト!!", "End. END, x%. it's; <|ENDOFTEXT|>. é, e\u0301. 3.5, ...a ½! 'S. a's,"]


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_hold_the_library_ids(make_docs, tmp_dir, name, by_word):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    pairs = [(i * 3, " ".join(rng.choice(TEXTS) or "" for _ in range(rng.randrange(6)))) for i in range(300)]
    pairs += list(enumerate(TEXTS, 10_000)) + [(None, "no id"), (3, "a again"), (3, "a again")]
    shards = write_tokens(make_docs(pairs), f"{tmp_dir}/tokens", path, end_id=1, by_word=by_word)
    got = sorted(read_tokens(shards, with_ids=True).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, (doc, text) in zip(got, sorted(pairs, key=lambda p: (p[0] is not None, p[0] or 0, p[1] or "")), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert row.ids == ids and row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(make_docs, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert read_tokens(write_tokens(make_docs([]), f"{tmp_dir}/tokens", path, end_id=1)).collect() == []
