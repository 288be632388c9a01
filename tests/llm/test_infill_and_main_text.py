"""Fill-in-middle documents against a plain version, and main texts of pages made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vitrine.llm.arrow import text_bytes
from vitrine.llm.infill import Boundaries, WaveletMatrix, move_middles, restore
from vitrine.llm.main_text import Page, extract


def test_ranks_count_every_code_before_any_place():
    codes = np.random.default_rng(4).integers(0, 4, 1_000).astype(np.uint8)
    matrix, ends = WaveletMatrix(codes), np.arange(1_001)
    for code in range(4):
        assert matrix.rank(code, ends).tolist() == [int((codes[:end] == code).sum()) for end in ends]


def test_cuts_at_the_end_of_slices_of_any_length():
    for n in range(1, 130):
        places = Boundaries(*text_bytes(pa.array(["." * n, "a", ""])))
        assert places.byte_after(np.array([n // 2, 1, 0])).tolist() == [n // 2, n + 1, n + 1]


def plain_move(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    tokens = re.findall("(?s)[A-Za-z]+|[^A-Za-z]", text or "")
    low, high = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text or ""
    spm = draws[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), output


def test_moved_middles_equal_a_plain_version_and_restore(make_docs, sentence):
    texts = [None, "", " ", "a", "é", "aé b", "ab<P>c", "<S", "x<", "日本語 text 🎉🎉", "\n\n\x00 a\r\n", "word" * 2_000_000, sentence(1, 5000)]
    texts += [sentence(k, k % 30) + "é<"[k % 2] for k in range(300)]
    docs = make_docs([*enumerate(texts), (None, "no id here"), (3, "a"), (3, "a")])
    moved = move_middles(docs).withColumn("restored", restore(F.col("output"), F.col("form")))
    rows = [tuple(row) for row in moved.collect()]
    wanted = [(doc_id, *plain_move(doc_id, text), text or "") for doc_id, text in [*enumerate(texts), (None, "no id here"), (3, "a"), (3, "a")]]
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(rows, key=key) == sorted(wanted, key=key)
    assert {row[2] for row in rows} == {"plain", "psm", "spm"}
    assert move_middles(make_docs([])).count() == 0


PAGES = "page_id bigint, url string, html string, site string, text string, paths string"
FRAME = """<html><head><title>Site</title><style>p{{}}</style></head><body><header>Shop of things</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, many of them, on this and every other page.</div>
<div class="{name} with-sidebar">{body}</div><div id="sidebar">Latest news, latest offers, latest everything.</div>
<div class="comments"><p>First! I do not agree with any of this, and here is why, at great length indeed.</div><footer>&copy; Shop</footer></body>"""


def test_main_text_leaves_out_what_stands_beside_it(spark):
    body = "<h1>Tea &amp; cake</h1><p>One\n  two<br>three <b>four</b><script>var a='</p>'</script><p>Five&nbsp;six.<ul><li>a<li>b</ul><form>Name <input></form>"
    text = "Tea & cake\nOne two three four\nFive six.\na\nb"
    pages = [(k, f"http://Shop.example.com/{k}", FRAME.format(name=f"post-{k}", body=body)) for k in range(9)]
    # a page whose own scores would choose its list of offers
    odd = FRAME.format(name="post-77", body="<p>Short.</p>").replace("<div id=\"sidebar\">", "<div class=extra><p>" + "Offers without end. " * 50)
    pages += [(77, "https://shop.example.com/77", odd), (10, None, None), (11, "http://a.example.org", ""), (12, "no host", "just text"),
              (13, "http://b.example.org", "<![if x]>a<b>b</b><!-- open <p>c"), (0, *pages[0][1:])]
    rows = extract(spark.createDataFrame([(*page, "x", "y", "z") for page in pages], PAGES)).collect()
    found = {row.page_id: row.text for row in rows}
    assert len(rows) == len(pages) and {row.page_id: row.url for row in rows} == {page[0]: page[1] for page in pages}
    assert found == {**{k: text for k in range(9)}, 77: "Short.", 10: "", 11: "", 12: "just text", 13: "ab"}
    assert extract(spark.createDataFrame([], PAGES)).count() == 0


def test_an_article_is_read_whole():
    sections = "".join(f"<section><h2>Part {k}</h2><p>{'word ' * (5 + 90 * k)}</section>" for k in range(2))
    page = Page(f"<main><article class='post has-comments'><h1>Title</h1>{sections}</article><aside>Other</aside></main>")
    assert page.read([]).split("\n")[:2] == ["Title", "Part 0"] and page.read([]).count("\n") == 4


def test_a_very_long_and_deeply_nested_page():
    page = Page("<div>" * 3_000 + "<p>" + "text " * 1_200_000 + "</p>" + "<p>more</p>" * 20_000)
    assert len(page.read([])) == 5 * 1_200_000 - 1 + 5 * 20_000
