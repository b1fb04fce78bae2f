from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabvec.llm.packing import pack
from tabvec.llm.tokens import encode, tokenizer_path
from tests.llm.samples import SCHEMA, corpus


def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_word_cache_gives_the_tokenizers_ids():
    texts = ["", " ", "a  b", "a   b \n c", "don't stop, it's 12 345!", "x  y z \x1c w", "<|endoftext|> a <|endoftext|>", "x <|endoftext|> y  <|endoftext|>  z a<|endoftext|>b c", "b a<|endoftext|>b <|endoftext|", "\n\n a", "日本 語 é ", "a\u00a0 b \u2003 c é \u3000d à b", "x\u2003 y \u2003z"]
    texts += [r[1] or "" for r in corpus(2)]
    ids, first = encode(pa.array(texts), tokenizer_path())
    t = tokenizer()
    for k, text in enumerate(texts):
        assert ids[first[k] : first[k + 1]].tolist() == [*t.encode(text, add_special_tokens=False).ids, 0]


def test_every_token_lies_in_one_window(spark):
    rows = corpus(8, 150)
    got = pack(spark.createDataFrame(rows, SCHEMA)).collect()
    t = tokenizer()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = []
        for start, part, total in sorted(pieces[doc_id]):
            assert start == len(ids)
            ids += part
        assert len(ids) == total
        assert ids == [*t.encode(text or "", add_special_tokens=False).ids, 0]
    for own in windows.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def test_windows_follow_the_shares(spark):
    # Made up: equal amounts of text of two sources, mixed three to one.
    rows = [(i, f"word{i} " * 700, "en", "ab"[i % 2], 0, "", "") for i in range(60)]
    got = pack(spark.createDataFrame(rows, SCHEMA).coalesce(1), shares={"a": 3, "b": 1}).collect()
    mixed = defaultdict(lambda: [0, 0])
    for r in got:
        mixed[r.sequence_id][r.id % 2] += r.length
    first = [v for k, v in mixed.items() if 4 <= k % 2**32 < 12]
    assert 2.2 < sum(a for a, _ in first) / sum(b for _, b in first) < 4


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        encode(pa.array(["a"]), tokenizer_path("word_bpe_49k.json"))


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0
