"""Small corpora made up for the tests: copies, shared passages, odd and long texts."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id long, chunk string, part string"


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Rows of SCHEMA. The last three columns only clash with names that operators may use."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "日本語", "naïve"]
    passage = " ".join(r.choices(vocabulary, k=60))
    texts = [None, "", "   ", "one", "two words", "x" * 5000, " ".join(["same"] * 300), "a b\tc\n\nd"]
    for i in range(n):
        words = r.choices(vocabulary, k=r.choice([3, 30, 120, 400]))
        if i % 3 == 0:
            words[len(words) // 2 : len(words) // 2] = passage.split()
        if i % 5 == 0 and len(texts) > 12:
            words = (texts[-3] or "").split()
            if words and i % 2:
                words[len(words) // 2] = "changed"
        texts.append(r.choice([" ", "\n", "  "]).join(words))
    r.shuffle(texts)
    return [(3 * i + 1, t, None if i % 7 == 0 else "en", [None, "a", "b", "c"][i % 4], -i, "x", None) for i, t in enumerate(texts)]
