"""Main-text extraction: a hand-made page, markup traps, and a brute-force check."""

from __future__ import annotations

import pandas as pd
import reference_extract as RX
from pyspark.sql import functions as F

from newsloom.operators import extract as X

# A made-up news page for the test.
HARBOUR_PAGE = """<html><head><title>Harbour reopens | Daily Example</title>
<script>var t="</p>";</script></head>
<body><ul><li><a href="/">Home</a></li><li><a href="/w">World</a></li></ul>
<h1>Harbour reopens</h1>
<p>The harbour reopened on Monday after three weeks of repairs, and the first ferries left
shortly after dawn with full decks.
<p>Photo: staff
<p>Fish &amp; chip shops along the quay said <b>trade</b> had already doubled.</p>
<h2>Comments</h2>
<p>I waited for that ferry all morning and nobody told us anything at all about the delay or the
new timetable.</p>
</body></html>"""

EXPECTED_TEXT = ("The harbour reopened on Monday after three weeks of repairs, and the first "
                 "ferries left shortly after dawn with full decks.")

TRAPS = [
    (10, '<P CLASS="x>y">One &lt;p&gt; two&#8217;s &nbsp;three</P><DIV>Four</DIV>'),
    (11, "<p>Before<script>var x = '<p>never closed"),
    (12, '<p>Link <a href="/a" title="a>b">in link</a> and out</p>'),
    (13, "<table><tr><td>Cell one</td><td>Cell two</td></tr></table><br/>After"),
    (14, "<p>Caf&eacute; &amp;amp; &#x41;&#66;</p><!-- <p>hidden</p> -->"),
    (15, "<footer><p>gone</p></footer><nav>menu</nav><p>kept</p>"),
]


def _pages(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, html string")


def test_harbour_page(spark):
    pages = _pages(spark, [(1, HARBOUR_PAGE), (1, HARBOUR_PAGE), (2, ""),
                           (3, '<ul><li><a href="/">Home</a></li></ul>'),
                           (4, "<p>One short sentence stands here alone.</p>"), (5, None)])
    text = {r.fetch_id: r.text for r in X.extract_main_text(pages).collect()}
    assert text == {1: EXPECTED_TEXT, 2: "", 3: "", 4: ""}
    blocks = X.page_blocks(pages).where("fetch_id = 1").orderBy("block_no").collect()
    assert [b.text for b in blocks][:3] == ["Home", "World", "Harbour reopens"]
    assert blocks[0].title == "Harbour reopens | Daily Example"
    labels = {r.block_no: r.is_content for r in
              X.classify_blocks(pages).where("fetch_id = 1").collect()}
    assert labels[1] is False and labels[2] is False and labels[4] is True and labels[6] is False
    selected = [r.block_no for r in X.select_article_blocks(pages).where("fetch_id = 1")
                .orderBy("block_no").collect()]
    assert selected == [3, 4, 5]


def test_markup_traps_match_reference(spark):
    pages = _pages(spark, TRAPS)
    got = {}
    for r in X.block_features(pages).join(X.page_blocks(pages), ["fetch_id", "block_no"]).collect():
        got.setdefault(r.fetch_id, []).append((r.block_no, r.text, r.words, r.link_words))
    for fid, page in TRAPS:
        _, bs = RX.blocks(page)
        assert sorted(got.get(fid, [])) == [
            (b["block_no"], b["text"], b["words"], b["link_words"]) for b in bs], fid
    texts = dict(X.page_blocks(pages).where("fetch_id = 10 and block_no = 1")
                 .select("fetch_id", "text").collect())
    assert texts[10] == "One <p> two\u2019s \xa0three"


def test_links_around_blocks_and_unquoted_apostrophes(spark):
    pages = _pages(spark, [
        (1, '<a href="/x"><h3>Linked headline here</h3><p>teaser words</p></a><p>plain text</p>'),
        (2, "<p title=don't>First para</p><p>Second's para</p>"),
        (3, "<p>An icon \ue002 stays \ue000 here</p>"),
        (4, '<p data-x = "a>b" hidden>Shown</p><p class="open>Also shown</p>')])
    got = {}
    for r in X.block_features(pages).join(X.page_blocks(pages), ["fetch_id", "block_no"]) \
            .orderBy("block_no").collect():
        got.setdefault(r.fetch_id, []).append((r.text, r.words, r.link_words))
    assert got == {
        1: [("Linked headline here", 3, 3), ("teaser words", 2, 2), ("plain text", 2, 0)],
        2: [("First para", 2, 0), ("Second's para", 2, 0)],
        3: [("An icon \ue002 stays \ue000 here", 6, 0)],
        4: [("Shown", 1, 0), ("Also shown", 2, 0)]}


def test_extraction_matches_reference_on_stored_pages(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/fetched_pages.parquet")
    src = pages.where(F.col("html").isNotNull()).select("fetch_id", "html").toPandas()
    got = X.extract_main_text(pages).toPandas().set_index("fetch_id")["text"]
    exp = pd.Series({r.fetch_id: RX.main_text(r.html) for r in src.itertuples()})
    assert len(got) == len(exp.index.unique())
    assert all(got[k] == v for k, v in exp.items())


def test_host_template_blocks(spark):
    rows = [(i, "h.example", f"<nav>x</nav><p>Menu</p><p>Story {i} text</p>") for i in range(5)]
    rows.append((9, "h.example", None))
    pages = spark.createDataFrame(rows, "fetch_id long, host string, html string")
    got = {(r.host, r.text): (r.pages, r.share) for r in X.host_template_blocks(pages).collect()}
    assert got == {("h.example", "Menu"): (5, 1.0)}


def test_only_pieces_with_references_leave_arrow():
    import pyarrow as pa

    from newsloom.functions.html import decode_references

    pieces = pa.array([["a &amp; b", "plain", None], [], None, ["&eacute;", "x"]])
    assert decode_references.func(pieces).to_pylist() == [["a & b", "plain", None], [], None, ["é", "x"]]
    assert decode_references.func(pieces.slice(0, 0)).to_pylist() == []
