from __future__ import annotations

import gzip
import hashlib

from campuslens.llm import warc
from campuslens.llm.html_blocks import html_blocks

PAGES = "page_id long, url string, html string, path string"


def test_archives_round_trip(spark, tmp_path):
    inner = gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n").decode("latin-1")
    rows = [(k, f"http://a/{k}", f"<p>{k}</p>" * (k * 5), "x") for k in range(120)]
    rows += [(200 + k, None, "same " * 300, "x") for k in range(5)] + [(300 + k, "u v\n", "short", "x") for k in range(3)]
    rows += [(400, "", None, "x"), (401, "u", "", None), (402, "u", inner * 40, "x"), (403, "u", "é" * (9 << 20), "x")]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    warc.write_warc(pages, f"{tmp_path}/archive")
    for size in (997, 1 << 26):
        found = {r.page_id: r for r in warc.read_warc(spark, f"{tmp_path}/archive", size).collect()}
        assert len(found) == len(rows)
        for page_id, _, html, _ in rows:
            payload, r = (html or "").encode(), found[page_id]
            revisit = 200 <= page_id < 204
            assert (r.record_type, r.refers_to) == (("revisit", 204) if revisit else ("response", None))
            assert (r.payload_digest, r.payload_bytes) == (hashlib.sha1(payload).hexdigest(), len(payload))
            assert r.payload is None if revisit else bytes(r.payload) == payload


def test_blocks_of_untidy_html():
    page = ("<!-- <p>no</p> --><title>T &amp; t</title><script>var a='</p>'</script><p title='a>b'>One <b>two\n"
            "</b>&eacute;<br>three<p>four<ul><li>five<li><a href=x>six</a></ul><div class=\"Top-ad\">seven</div")
    blocks = html_blocks(page)
    assert [b.text for b in blocks] == ["T & t", "One two é three", "four", "five", "six", "seven</div"]
    assert blocks[4].path == ("ul", "li") and blocks[4].linked == 1
    assert blocks[5].path == ("div", ".top", ".ad") and html_blocks("") == []


def test_only_whole_elements_without_text_are_skipped():
    page = ("<p>one</p><svg width='1' title='a>b'/><p>two</p><svg/><p>three</p><svg-icon name=x></svg-icon><p>four</p>"
            "<template-x><p>five</p></template-x><svg a='/>'><text>no</text></svg><p>six</p><select\n><option>no</select>"
            "<script src=x/>no</script><p>seven<SVG /></p><style>no")
    assert [b.text for b in html_blocks(page)] == ["one", "two", "three", "four", "five", "six", "seven"]
