"""Fast exact tokenization of many texts: every distinct word is encoded once."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tabvec.llm.hashing import joined, range_hashes

_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21)])


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: How a byte-level tokenizer cuts a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def check_rule(settings: dict) -> None:
    """Refuse a tokenizer file that cuts or alters texts in another way than by PIECES."""
    cut = settings.get("pre_tokenizer") or {}
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space", True)
    strips = any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in settings.get("added_tokens", []))
    model = settings["model"]
    others = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
    if not plain or strips or others or settings.get("normalizer") or model.get("type", "BPE") != "BPE":
        raise ValueError("only plain byte-level BPE tokenizer files are supported")


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level vocabulary of a ``tokenizers`` file, run by a faster library, and the bytes of each id.

    Such files write bytes that do not print as the characters from 256 on, in order; an id is
    also the rank of its merge.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}
    tokenizer = Tokenizer.from_file(path)
    check_rule(json.loads(tokenizer.to_str()))
    special = {t.content: k for k, t in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in tokenizer.get_vocab().items() if token not in special}
    sizes = {rank: len(token) for token, rank in ranks.items()} | {k: len(name.encode()) for name, k in special.items()}
    byte_counts = np.zeros(max(sizes) + 1, np.int64)
    byte_counts[list(sizes)] = list(sizes.values())
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special), byte_counts


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Blanks between two characters that are no white space.

    A byte-level tokenizer always begins a new piece there, so texts can be cut at them without
    changing their ids. Characters that share their first bytes with white space don't count.
    """
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 0) & (at < len(data) - 1)]
    after, before = data[at + 1], data[at - 1]
    wide = (before >= 0x80) & (np.isin(data[at - 2], [0xC2]) | np.isin(data[at - 3], [0xE1, 0xE2, 0xE3]))
    return at[~(_SPACE[after] | _SPACE[before] | wide | np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3]))]


def encode(texts: pa.Array | pa.ChunkedArray, path: str, end: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, ``end`` behind each text, and where each text begins.

    Null texts count as empty. The name of a special token in a text becomes that token, as the
    tokenizer does by default.
    """
    encoder, byte_counts = _encoder(path)
    data, offsets = joined(texts)
    firsts = offsets[:-1]
    begins = np.concatenate([safe_cuts(data), firsts])
    order = np.argsort(begins, kind="stable")
    begins, outer = begins[order], order >= len(order) - len(firsts)
    ends = np.append(begins[1:], len(data))
    outer_end = np.append(outer[1:], True) if len(outer) else outer
    ends = ends - outer_end  # without the line feed behind each text
    alone = outer | outer_end

    inner = np.flatnonzero(~alone)
    codes, distinct = pd.factorize(range_hashes(data, begins[inner], ends[inner]))
    sample = np.empty(len(distinct), np.int64)
    sample[codes[::-1]] = inner[::-1]
    lengths = ends[sample] - begins[sample]
    word_ends = np.cumsum(lengths)
    words = data[np.arange(lengths.sum()) + np.repeat(begins[sample] - word_ends + lengths, lengths)]
    ids = np.array(encoder.encode(words.tobytes().decode(), allowed_special="all"), np.uint32)
    upto = np.searchsorted(np.cumsum(byte_counts[ids]), word_ends, "right")
    sizes = np.diff(upto, prepend=0)

    raw = data.tobytes()
    others = [encoder.encode(raw[b:e].decode(), allowed_special="all") for b, e in zip(begins[alone], ends[alone], strict=True)] + [[end]]
    more = np.array([len(x) for x in others])
    table = np.concatenate([ids, np.fromiter(chain.from_iterable(others), np.uint32, more.sum())])
    sizes = np.concatenate([sizes, more])
    table_begins = np.cumsum(sizes) - sizes

    every = np.empty(len(begins), np.int64)
    every[inner] = codes
    every[alone] = len(distinct) + np.arange(len(others) - 1)
    last = np.flatnonzero(outer_end) + 1
    every = np.insert(every, last, len(sizes) - 1)
    length = sizes[every]
    stop = np.cumsum(length)
    at = np.arange(length.sum()) + np.repeat(table_begins[every] - stop + length, length)
    return table[at], np.concatenate([[0], stop[last + np.arange(len(last))]]).astype(np.int64)
