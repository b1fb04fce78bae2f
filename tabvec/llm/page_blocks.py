"""Web pages as lists of leaf blocks: the text between two block-level tags, with where it stands."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from tabvec.operators.text import BLOCK_TAGS

BLOCKS = BLOCK_TAGS | {"button", "caption", "center", "hgroup", "label", "legend", "menu", "noscript", "optgroup", "option", "search", "select", "svg", "template"}
NO_TEXT = {"button", "noscript", "option", "select", "svg", "template"}  # what these hold is never running text
# A new element of the first kind ends an open one of the second, unless one of the third lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TOKEN = re.compile(rf"""
    <!--(?:-?>|.*?--!?>|(?P<open_comment>.*))
    | <(?P<raw>script|style|textarea|title|iframe|xmp)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\b[^>]*>|(?P<open_raw>\Z))
    | <[!?][^>]*>
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>""", re.S | re.I | re.X)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """A text, the tag around it, the marks of all elements around it and of the nearest marked one, and its share of linked characters."""

    text: str
    tag: str
    around: frozenset[str]
    nearest: frozenset[str]
    linked: float


class Marks:
    """What elements tell about their role: their tag, and known words in their class, id and role."""

    def __init__(self, words: list[str]):
        short, long = ("|".join(w for w in sorted(words, key=len, reverse=True) if (len(w) > 4) == k) for k in (False, True))
        self.words = re.compile(f"(?<![a-z])(?:{short})s?(?![a-z])|{long}")
        self.plain = {"body", "div", "html", "li", "p", "table", "tbody", "td", "th", "thead", "tr", "ul", "ol", "span"}

    def of(self, tag: str, attributes: str) -> frozenset[str]:
        marks = set() if tag in self.plain else {tag}
        if "=" in attributes and tag not in ("body", "html"):  # classes there describe the whole page
            for values in NAMED.findall(attributes):
                marks.update(f".{word.rstrip('s')}" for word in self.words.findall("".join(values).lower()))
        return frozenset(marks)


def leaf_blocks(page: str, marks: Marks) -> list[Block]:
    """All blocks with text, in page order; character references are decoded and white space runs are one blank."""
    found: list[Block] = []
    none: frozenset[str] = frozenset()
    stack = [("", none, none, False)]  # tag, marks around, nearest marks, whether text is dropped
    open_tags: dict[str, int] = {}
    buffer: list[str] = []
    linked, links, last = 0, 0, 0

    def close(depth: int) -> None:
        for tag, *_ in stack[depth:]:
            open_tags[tag] -= 1
        del stack[depth:]

    def flush() -> None:
        nonlocal linked
        if buffer:
            tag, around, nearest, dropped = stack[-1]
            text = "" if dropped else " ".join(html.unescape("".join(buffer)).split())
            if text:
                found.append(Block(text, tag, around, nearest, min(1.0, linked / len(text))))
            buffer.clear()
        linked = 0

    for token in TOKEN.finditer(page, 0, page.rfind(">") + 1):
        if token.start() > last:
            text = page[last : token.start()]
            buffer.append(text)
            if links:
                linked += len(text)
        last = token.end()
        name = token["name"]
        if name is None:
            if token["open_comment"] is not None or token["open_raw"] is not None:
                last = len(page)  # never closed: nothing behind it shows
            continue
        name = name.lower()
        if name not in BLOCKS:
            if name == "a":
                links = 0 if token["end"] else 1
            elif name == "br":
                buffer.append(" ")
            continue
        flush()
        if token["end"]:
            links = 0
            if open_tags.get(name):
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name))
            continue
        if stack[-1][0] == "p":
            close(len(stack) - 1)
        ends, within = ENDS.get(name, (none, none))
        if any(open_tags.get(tag) for tag in ends):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ends:
                    close(k)
                    break
                if stack[k][0] in within:
                    break
        if name != "hr":
            _, around, nearest, dropped = stack[-1]
            own = marks.of(name, token["attributes"])
            stack.append((name, around | own if own else around, own or nearest, dropped or name in NO_TEXT))
            open_tags[name] = open_tags.get(name, 0) + 1
    buffer.append(page[last:])
    flush()
    return found
