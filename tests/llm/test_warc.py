import hashlib

import numpy as np

from tabvec.llm.warc import reachable, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, value string, head string"
# Made up: pages that hold the magic, a whole record, or nearly one.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
LONG = "<p>é</p>" * 300
PAGES = [None, "", "plain", "WARC/1.1\r\n", FAKE, "x" + FAKE * 3, FAKE + "WARC/1.1\r\nContent-Length: 5", LONG, LONG, LONG, "\r\n\r\n" * 9, "日本" * 900 + FAKE]


def test_round_trip(spark, tmp_path):
    rows = [(k, None if k % 3 else f"http://a.example/{k}:80\r\n?q", t, "v", "h") for k, t in enumerate(PAGES * 3)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    got = {int(r.headers["warc-record-id"][10:-1]): r for r in read_archives(spark, path).collect()}
    short = {int(r.headers["warc-record-id"][10:-1]): r for r in read_archives(spark, path, payloads=False).collect()}
    assert sorted(got) == sorted(short) == list(range(len(rows)))
    for k, url, text, *_ in rows:
        raw = (text or "").encode()
        same = [i for i, _, t, *_ in rows if (t or "") == (text or "")]
        again = len(raw) >= 1000 and k != max(same)
        r = got[k]
        assert r.headers["warc-type"] == ("revisit" if again else "response")
        assert r.headers.get("warc-refers-to") == (f"<urn:page:{max(same)}>" if again else None)
        assert r.payload == (b"" if again else raw)
        assert r.headers["warc-payload-digest"] == "sha1:" + hashlib.sha1(raw).hexdigest()
        assert r.headers.get("warc-target-uri") == (url and url.replace("\r\n", " "))
        assert short[k].intact in (True, None)
        assert short[k].intact or again or "WARC" in text


def test_small_blocks_give_the_same_records(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([(k, "u", t, "", "") for k, t in enumerate(PAGES * 3)], SCHEMA).coalesce(1), path)
    want = sorted((r.offset, r.payload) for r in read_archives(spark, path).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert sorted((r.offset, r.payload) for r in read_archives(spark, path).collect()) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_chain_skips_what_no_record_names():
    begins = np.array([0, 10, 15, 30, 40])
    assert reachable(begins, np.array([10, 30, 40, 99, 99])).tolist() == [True, True, False, True, False]


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert read_archives(spark, path).count() == 0
