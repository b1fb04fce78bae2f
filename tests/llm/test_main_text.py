import itertools
import random
import time

import numpy as np
import pytest

from tabvec.llm.labelled_pages import labelled_pages
from tabvec.llm.main_text import MARKS, Field, chances, decode, extract_main_text, features, fit, main_blocks, page_main_texts
from tabvec.llm.page_blocks import leaf_blocks

# Pages made up for these tests, in layouts that the training pages don't share; "+" marks main text.
PAGES = [
    """<!doctype html><html><body class="home sidebar-left"><header id="site-header"><a href=/>The Daily Lamp</a><p class=tagline>Light for all</p></header>
    <nav class="primary-nav"><ul><li><a href=/a>World</a><li><a href=/b>Sport</a></ul></nav>
    <main><article class="hentry"><header><h1>+Lamps are back</h1></header>
    <p>+People buy more lamps than ever, says a report &amp; a&nbsp;study.<br>It was paid for by <em>no one</em>.
    <aside class="related-posts"><h4>Related</h4><a href=/c>Candles are out</a></aside>
    <p>+It is dark.
    <h2>+Why now?</h2><ul><li>+Nights are long<li>+Oil is dear</ul>
    <div class="share-buttons"><a href=#>Tweet</a> <a href=#>Mail</a></div></article>
    <section id="comments"><h3>2 thoughts</h3><ol><li class="comment"><cite>Ann</cite><p>I never liked lamps. The sun is enough for me, and it is free for everyone.</p></li></ol>
    <form><label>Name</label><input><textarea>Write here</textarea><button>Send</button></form></section></main>
    <footer><p>&copy; 2031 The Daily Lamp</p></footer></body></html>""",
    """<div class="cookie-banner">We use cookies. <button>OK</button></div><div id="menu"><a href=1>Start</a> | <a href=2>Shop</a></div>
    <table><tr><td class="sidebar"><p>Top sellers</p><p><a href=3>Blue hat</a></p></td><td class="content"><h1>+How to wash a hat</h1>
    <p>+Fill a bowl with cold water, and add a spoon of soap before the hat goes in.</p><pre>+soap   = 1
    water = 9</pre><p>+Wait.</p><table><tr><th>+Hat<th>+Hours<tr><td>+Wool<td>+9</table></td></tr></table>
    <div class="ad-slot">Hats from 9.99!</div><div id="footer">Terms | Privacy</div><script>document.write("<p>no</p>")</script>""",
    "+Just a line &lt; 3",
    "<nav><a href=/>Only</a><a href=/x>menus</a></nav><footer>here</footer>",
]


@pytest.fixture(scope="module")
def field() -> Field:
    return fit()


def plain(page: str) -> tuple[str, list[str]]:
    """The page without its marks, and the blocks that were marked."""
    blocks = [b.text for b in leaf_blocks(page, MARKS)]
    return page.replace("+", ""), [text[1:] for text in blocks if text.startswith("+")]


def test_pages_in_unseen_layouts(field):
    for page in PAGES:
        html, want = plain(page)
        assert main_blocks(html, field) == want


def test_held_out_accuracy(field):
    right = [a == b for page, labels in labelled_pages(300, seed=5) for a, b in zip(
        decode([sum(field.weights.get(n, 0) for n in features(b)) for b in leaf_blocks(page, MARKS)], field), labels, strict=True)]
    assert np.mean(right) > 0.97


def test_chances_and_decoding_equal_brute_force():
    r = np.random.default_rng(1)
    for n in range(1, 7):
        scores, pairs, first, last = r.normal(size=(n, 2)) * 2, r.normal(size=(2, 2)), r.normal(size=2), r.normal(size=2)
        scores[:, 0] = 0
        labels = list(itertools.product((0, 1), repeat=n))
        weight = [first[y[0]] + last[y[-1]] + sum(scores[t, c] for t, c in enumerate(y)) + sum(pairs[a, b] for a, b in itertools.pairwise(y)) for y in labels]
        share = np.exp(weight) / np.exp(weight).sum()
        padded = np.concatenate([scores, r.normal(size=(3, 2))])[None]
        single, both = chances(padded, pairs, first, last, np.array([n]))
        assert np.allclose(single[0, :n, 1], [sum(s for s, y in zip(share, labels, strict=True) if y[t]) for t in range(n)])
        assert np.allclose(single[0, n:], 0)
        assert np.isclose(both[0, 1], sum(s * sum(p == (0, 1) for p in itertools.pairwise(y)) for s, y in zip(share, labels, strict=True)))
        assert decode(scores[:, 1].tolist(), Field({}, pairs, first, last)) == [bool(c) for c in labels[int(np.argmax(weight))]]


def test_blocks_of_odd_markup():
    def texts(page):
        return [b.text for b in leaf_blocks(page, MARKS)]

    assert texts("<p>a<b>b</b>c<!-- x > <p> -->d<br>e</p>f <i title='>'>g</i>") == ["abcd e", "f g"]
    assert texts("<li>1<li>2<ul><li>3</ul>4</li>5") == ["1", "2", "3", "4", "5"]
    assert texts("a<script>if (a<b) '</p>'</script >b<style>p{}") == ["ab"]
    assert texts("a < b > c & d &unknown; &#x41;") == ["a < b > c & d &unknown; A"]
    assert texts("x</div></p></table>y<!-- open <p>z</p>") == ["x", "y"]
    assert texts("") == texts("   \n") == texts("<p></p><div>&nbsp;</div>") == []


def test_rows_and_clashing_columns(spark, field):
    html, want = plain(PAGES[0])
    rows = [(1, None, "x", 1), (1, None, "x", 1), (None, "", "x", 1), (2, html, None, 2), (2, html, None, 2)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, main_text string, text int"), field)
    assert got.columns == ["page_id", "html", "text", "main_text"]
    assert sorted(r.main_text for r in got.collect()) == ["", "", "", *["\n\n".join(want)] * 2]
    assert extract_main_text(spark.createDataFrame([], "html string"), field).count() == 0


def test_long_and_broken_pages_take_linear_time(field):
    start = time.monotonic()
    body = "".join(f"<p>Sentence number {k} stands here.</p>" for k in range(100_000))
    assert len(main_blocks(f"<article>{body}</article>", field)) == 100_000
    r = random.Random(1)
    for page in ("<a " * 500_000, "<!--" * 500_000, "<div>" * 200_000 + "</p>" * 200_000, '<a b="' * 300_000, "".join(r.choices("<>/ab =\"'!-", k=1_000_000))):
        leaf_blocks(page, MARKS)
    assert time.monotonic() - start < 60


def test_stored_pages(spark, data_dir):
    rows = page_main_texts(spark, data_dir).collect()
    html = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    assert len(rows) == len(html)
    for row in rows:
        article = html[row.page_id].partition("<article>")[2].partition("</article>")[0]
        assert row.text == "\n\n".join(b.text for b in leaf_blocks(article, MARKS))
        assert row.n_chars == len(row.text)
