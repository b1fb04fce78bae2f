"""HTML extraction and recursive chunking: worked examples and laws."""

from __future__ import annotations

import contextlib
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tabvec.operators.text import chunk_documents, html_to_text, pages_to_documents, split_text
from tabvec.plans import pages


def test_chunk_examples():
    assert split_text("aaa bbb ccc", 7) == ["aaa bbb", "ccc"]
    assert [len(c) for c in split_text("x" * 1200, 500)] == [500, 500, 200]
    two = ("a" * 300) + "\n\n" + ("b" * 300)
    assert split_text(two, 500) == ["a" * 300, "b" * 300]
    assert split_text("", 500) == [] and split_text("  \n ", 500) == [] and split_text(None) == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \n\té")), max_size=400), st.integers(1, 40))
def test_chunk_laws(text, size):
    chunks = split_text(text, size)
    assert all(0 < len(c) <= size for c in chunks)
    assert all(c == c.strip() for c in chunks)
    assert "".join("".join(c.split()) for c in chunks) == "".join(text.split())


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \n")), max_size=300), st.integers(4, 40), st.integers(0, 12))
def test_chunk_overlap_laws(text, size, overlap):
    chunks = split_text(text, size, overlap)
    assert all(0 < len(c) <= size for c in chunks)
    assert all(c in text for c in chunks)
    assert "".join(text.split()).startswith("".join(chunks[0].split())) if chunks else not text.split()
    if overlap == 0:
        assert "".join("".join(c.split()) for c in chunks) == "".join(text.split())


def test_chunk_overlap_example():
    # pieces keep their leading blank: "aa", " bb", " cc", " dd"
    assert split_text("aa bb cc dd", 6, overlap=3) == ["aa bb", "bb cc", "cc dd"]
    assert split_text("aa bb cc dd", 6, overlap=0) == ["aa bb", "cc dd"]
    assert split_text("aa bb cc dd", 5, overlap=3) == ["aa bb", "cc", "dd"]


def test_html_extraction():
    # made-up page for the test: script holding a closing paragraph tag, comments, entities
    html = (
        "<!DOCTYPE html><html><head><title> Tea &amp;\n Cake </title><style>p{color:red}</style>"
        "<script>var s = '</p><p>not text</p>'; if (a < b) {}</script></head><body>"
        "<nav>Home &middot; About</nav><!-- hidden note --><p>First &quot;para&quot;<br>line two"
        "<p>Second &#169; &copy;<li>item</body></html>"
    )
    title, text = html_to_text(html)
    assert title == "Tea & Cake"
    assert "not text" not in text and "hidden note" not in text and "color" not in text
    assert "<" not in text
    assert "Home · About" in text and 'First "para"' in text and "© ©" in text and "item" in text
    assert text.index("First") < text.index("line two") < text.index("Second")
    assert html_to_text("just words  here ") == (None, "just words  here")
    assert html_to_text("") == (None, "") and html_to_text(None) == (None, None)


def test_pages_job_keeps_every_page(spark, data_dir, duck):
    got = pages.pages_to_documents(spark, data_dir)
    assert got.count() == duck.execute("SELECT count(*) FROM web_pages").fetchone()[0]
    for r in got.collect():
        if r.text is not None:
            assert not re.search(r"<(p|div|script|style|/p)\b", r.text)


def test_question_chunks(spark, data_dir, duck):
    got = pages.chunk_question_bodies(spark, data_dir).collect()
    assert all(0 < len(r.text) <= 500 for r in got)
    bodies = duck.execute("SELECT id, body FROM questions").fetchall()
    by_id: dict = {}
    for r in sorted(got, key=lambda r: (r.id, r.chunk_no)):
        by_id.setdefault(r.id, []).append(r.text)
    expected_rows = sum(len(split_text(b)) for _, b in bodies)
    assert len(got) == expected_rows


def test_texts_reach_python_in_small_batches(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a b</p>")], "page_id long, url string, html string")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        chunk_documents(pages_to_documents(pages), "text", ["page_id"], 500).explain()
    # plain functions get about a hundred rows at a time, Arrow functions thousands; each runs once
    assert out.getvalue().count("BatchEvalPython") == 2 and "ArrowEvalPython" not in out.getvalue()
