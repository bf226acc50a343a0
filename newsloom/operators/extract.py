"""Main-text extraction: separate an article's text from a page's boilerplate.

A page is segmented into ordered text blocks, each block is measured (words
and words inside links), classified as content or boilerplate from its own
and its neighbours' counts (the shallow-text-feature decision tree of
Kohlschuetter et al., WSDM 2010), the main run of content blocks is kept,
caption-like fragments are dropped and the rest is joined in page order.

All of it is per-page work, so it runs as array expressions on the page's
own row: no shuffle, no window, and no Python except HTML character-reference
decoding. Only exact repeats of a fetch are removed, after the page has been
reduced to its (much smaller) block array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.arrays import explode_elements
from newsloom.functions.html import decode_pieces

# Markers put in place of tags during segmentation: Unicode noncharacters, which no text may
# hold (icon fonts use the private-use characters). Stray ones in a page are removed.
LINK_OPEN = "\ufdd0"
LINK_CLOSE = "\ufdd1"
BLOCK_BREAK = "\ufdd2"
WORD_START = "\ufdd3"

# The attribute part of a tag. A '>' inside a quoted value does not end the tag; a quote opens
# a value only right after '=', so the apostrophe of title=don't is plain text.
_ATTRS = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
# Elements removed with their content; an unclosed one runs to the end.
DROPPED_ELEMENTS = ("script", "style", "head", "nav", "footer")
# Tags that split text into blocks.
BLOCK_TAGS = ("p", "div", "br", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul",
              "ol", "table", "tr", "td", "th", "article", "section", "aside",
              "header", "main", "figure", "figcaption", "blockquote", "pre",
              "form", "body", "html")

REMOVE_PATTERN = (r"(?is)<!--.*?(?:-->|\z)|<(" + "|".join(DROPPED_ELEMENTS)
                  + r")(?=[\s/>])" + _ATTRS + r">.*?(?:</\1\s*>|\z)"
                  + f"|[{LINK_OPEN}-{WORD_START}]+")
LINK_OPEN_PATTERN = r"(?i)<a(?=[\s/>])" + _ATTRS + ">"
LINK_CLOSE_PATTERN = r"(?i)</a\s*>"
BLOCK_TAG_PATTERN = (r"(?i)</?(?:" + "|".join(BLOCK_TAGS) + r")(?=[\s/>])"
                     + _ATTRS + ">")
ANY_TAG_PATTERN = r"</?[A-Za-z][^\s/>]*" + _ATTRS + r">|<![^>]*>|<\?[^>]*>"
# A block break inside a link; the next match starts where this one ended.
LINKED_BREAK_PATTERN = (f"(?:{LINK_OPEN}|(?!^)\\G)[^{LINK_CLOSE}{BLOCK_BREAK}]*+{BLOCK_BREAK}")
TITLE_PATTERN = r"(?is)<title(?=[\s/>])" + _ATTRS + r">(.*?)(?:</title\s*>|\z)"
# Block text that opens a comments section: '12 Comments', 'comment'.
COMMENTS_HEADING = r"(?i)^([0-9]+ )?comments?$"
# Separators between the parts of a page title: 'Headline | Site'.
TITLE_SEPARATORS = r" - | \| | : "
# Five consecutive words where only the fifth ends a clause.
CLAUSE = r"(^| )([^ ]*[^ ,.:;!?] ){4}[^ ]*[,.:;!?]( |$)"

_WS = r"[\t\n\x0B\f\r ]+"

BLOCK_FIELDS = "block_no int, text string, words int, link_words int"


def _normalise(c: Column) -> Column:
    """Collapse ASCII whitespace runs to one space and trim spaces."""
    return F.btrim(F.regexp_replace(c, _WS, " "), F.lit(" "))


def _link_words(piece: Column) -> Column:
    """Words of a block whose first character lies inside an <a> element.

    The piece keeps link markers, which are transparent to word boundaries.
    Three native passes: mark each word start (a visible character after the
    block start or a space, markers skipped), delete the text outside links
    (from the block start or a closing marker up to the next opening one)
    and count the marks that remain. A block that begins inside a link starts
    with an opening marker; another one inside a link keeps it open.
    """
    marks = f"{LINK_OPEN}{LINK_CLOSE}"
    spaced = F.regexp_replace(piece, _WS, " ")
    starts = F.regexp_replace(spaced, f"(^| )([{marks}]*)(?=[^ {marks}])", f"$1$2{WORD_START}")
    inside = F.regexp_replace(starts, f"(?:^|{LINK_CLOSE})[^{LINK_OPEN}]*", "")
    return F.regexp_count(inside, F.lit(WORD_START)).cast("int")


def page_structure(pages: DataFrame, key: str = "fetch_id",
                   html: str = "html", carry: tuple[str, ...] = (),
                   distinct: bool = True) -> DataFrame:
    """One row per page: its title and its ordered block array.

    ``blocks`` holds ``struct<block_no, text, words, link_words>`` for every
    non-empty visible text block. Pages with null html are skipped; exact
    repeats of a key are kept once (``distinct=False`` leaves that to the
    caller, which can then drop repeats after reducing the page further).
    ``carry`` names columns passed through.
    """
    h = F.col(html)
    body = F.regexp_replace(h, REMOVE_PATTERN, "")
    body = F.regexp_replace(body, LINK_OPEN_PATTERN, LINK_OPEN)
    body = F.regexp_replace(body, LINK_CLOSE_PATTERN, LINK_CLOSE)
    body = F.regexp_replace(body, BLOCK_TAG_PATTERN, BLOCK_BREAK)
    body = F.regexp_replace(body, ANY_TAG_PATTERN, "")
    body = F.regexp_replace(body, LINKED_BREAK_PATTERN, f"$0{LINK_OPEN}")
    raw_title = F.when(h.rlike(r"(?i)<title(?=[\s/>])"),
                       F.regexp_extract(h, TITLE_PATTERN, 1))
    # The title rides along as the last piece so one decode call serves both.
    pieces = F.concat(F.split(body, BLOCK_BREAK), F.array(F.coalesce(raw_title, F.lit(""))))
    staged = (pages.where(h.isNotNull())
              .select(F.col(key), *carry, raw_title.isNotNull().alias("_has_title"),
                      decode_pieces(pieces).alias("_pieces")))
    parts = F.slice("_pieces", 1, F.size("_pieces") - 1)
    measured = F.transform(parts, lambda p: F.struct(
        _normalise(F.regexp_replace(p, f"[{LINK_OPEN}{LINK_CLOSE}]", "")).alias("text"),
        _link_words(p).alias("link_words")))
    kept = F.filter(measured, lambda b: b["text"] != "")
    numbered = F.transform(kept, lambda b, i: F.struct(
        (i + 1).cast("int").alias("block_no"), b["text"].alias("text"),
        F.size(F.split(b["text"], " ")).cast("int").alias("words"),
        b["link_words"].alias("link_words")))
    title = F.when(F.col("_has_title"),
                   _normalise(F.regexp_replace(F.element_at("_pieces", -1),
                                               f"[{LINK_OPEN}{LINK_CLOSE}]", "")))
    out = staged.select(F.col(key), *carry, title.alias("title"), numbered.alias("blocks"))
    return out.dropDuplicates([key]) if distinct else out


def _neighbour(blocks: Column, i: Column, field: str) -> Column:
    """Field of the block at 1-based position i, 0 when there is none."""
    return F.coalesce(F.when(i > 0, F.try_element_at(blocks, i)[field]), F.lit(0))


def _classified(blocks: Column) -> Column:
    """Add is_content to each block from its own and its neighbours' counts."""
    def label(b, i):
        w, lw = b["words"], b["link_words"]
        pw, plw = _neighbour(blocks, i, "words"), _neighbour(blocks, i, "link_words")
        nw = _neighbour(blocks, i + 2, "words")
        dense = F.lit(3) * lw > w
        plain_prev = F.lit(9) * plw <= F.lit(5) * pw
        content = (F.when(dense, False)
                   .when(plain_prev, (w > 16) | (nw > 15) | (pw > 4))
                   .otherwise((w > 40) | (nw > 17)))
        return F.struct(b["block_no"].alias("block_no"), b["text"].alias("text"),
                        w.alias("words"), lw.alias("link_words"),
                        content.alias("is_content"))
    return F.transform(blocks, label)


def _before_comments(classified: Column) -> Column:
    """Blocks before the first comments heading (all blocks if none)."""
    cut_at = F.array_position(
        F.transform(classified, lambda b: b["text"].rlike(COMMENTS_HEADING)), True)
    return F.when(cut_at > 0, F.slice(classified, 1, cut_at - 1)).otherwise(classified)


def _best_run(content: Column) -> Column:
    """First and last block_no of the run of content blocks with most words.

    Content blocks at most two block numbers apart belong to one run; the
    earliest run wins a tie. One left-to-right fold, linear in the blocks.
    """
    init = F.struct(F.lit(None).cast("int").alias("cs"), F.lit(None).cast("int").alias("ce"),
                    F.lit(0).alias("cw"), F.lit(None).cast("int").alias("bs"),
                    F.lit(None).cast("int").alias("be"), F.lit(0).alias("bw"))

    def step(acc, b):
        new_run = acc["ce"].isNull() | (b["block_no"] - acc["ce"] > 2)
        cs = F.when(new_run, b["block_no"]).otherwise(acc["cs"])
        cw = F.when(new_run, b["words"]).otherwise(acc["cw"] + b["words"])
        better = cw > acc["bw"]
        return F.struct(cs.alias("cs"), b["block_no"].alias("ce"), cw.cast("int").alias("cw"),
                        F.when(better, cs).otherwise(acc["bs"]).alias("bs"),
                        F.when(better, b["block_no"]).otherwise(acc["be"]).alias("be"),
                        F.when(better, cw).otherwise(acc["bw"]).cast("int").alias("bw"))

    return F.aggregate(content, init, step)


def _run_start(before: Column, title: Column, run_start: Column) -> Column:
    """Move the run start back to the nearest earlier block naming the title."""
    names = F.array_union(F.array(title), F.split(title, TITLE_SEPARATORS))
    heading = F.array_max(F.transform(
        F.filter(before, lambda b: (b["block_no"] < run_start)
                 & F.array_contains(names, b["text"])),
        lambda b: b["block_no"]))
    return F.coalesce(F.when(title.isNotNull(), heading), run_start)


def _blocks_only(c: Column) -> Column:
    return F.transform(c, lambda b: F.struct(b["block_no"].alias("block_no"),
                                             b["text"].alias("text")))


def article_structure(pages: DataFrame, key: str = "fetch_id",
                      html: str = "html", distinct: bool = True) -> DataFrame:
    """Per page: title, classified blocks, selected blocks and sentence blocks.

    Each stage is its own projection so that the folds run once per page.
    """
    s = page_structure(pages, key, html, distinct=distinct)
    s = s.select(key, "title", _classified(F.col("blocks")).alias("classified"))
    s = s.select(key, "title", "classified",
                 _before_comments(F.col("classified")).alias("before"))
    s = s.select(key, "title", "classified", "before",
                 F.filter("before", lambda b: b["is_content"]).alias("content"))
    s = s.select(key, "title", "classified", "before", "content",
                 _best_run(F.col("content")).alias("run"))
    s = s.select(key, "title", "classified", "content", "run",
                 _run_start(F.col("before"), F.col("title"), F.col("run.bs")).alias("start"))
    s = s.select(key, "title", "classified",
                 F.filter("content", lambda b: (b["block_no"] >= F.col("start"))
                          & (b["block_no"] <= F.col("run.be"))).alias("selected"))
    return s.select(key, "title", "classified", "selected",
                    F.filter("selected", lambda b: b["text"].rlike(CLAUSE)).alias("sentences"))


def page_blocks(pages: DataFrame) -> DataFrame:
    """Ordered visible text blocks of each downloaded page, with its title."""
    return (explode_elements(page_structure(pages), "blocks", ("fetch_id", "title"), "b")
            .select("fetch_id", F.col("b.block_no").alias("block_no"),
                    F.col("b.text").alias("text"), "title"))


def block_features(pages: DataFrame) -> DataFrame:
    """Words and linked words of each block, with link density."""
    return (explode_elements(page_structure(pages), "blocks", ("fetch_id",), "b")
            .select("fetch_id", F.col("b.block_no").alias("block_no"),
                    F.col("b.words").alias("words"), F.col("b.link_words").alias("link_words"),
                    (F.col("b.link_words") / F.col("b.words")).cast("double")
                    .alias("link_density")))


def classify_blocks(pages: DataFrame) -> DataFrame:
    """Content or boilerplate label of every block."""
    s = page_structure(pages)
    return (explode_elements(s, _classified(F.col("blocks")), ("fetch_id",), "b")
            .select("fetch_id", F.col("b.block_no").alias("block_no"),
                    F.col("b.is_content").alias("is_content")))


def select_article_blocks(pages: DataFrame) -> DataFrame:
    """The blocks of each page's main content run."""
    return (explode_elements(article_structure(pages), "selected", ("fetch_id",), "b")
            .select("fetch_id", F.col("b.block_no").alias("block_no"),
                    F.col("b.text").alias("text")))


def sentence_blocks(pages: DataFrame) -> DataFrame:
    """Selected blocks that hold at least one full clause."""
    return (explode_elements(article_structure(pages), "sentences", ("fetch_id",), "b")
            .select("fetch_id", F.col("b.block_no").alias("block_no"),
                    F.col("b.text").alias("text")))


def main_text(sentences: Column) -> Column:
    """Sentence block texts in page order, joined by line feeds ('' if none)."""
    return F.coalesce(F.array_join(F.transform(sentences, lambda b: b["text"]), "\n"),
                      F.lit(""))


def extract_main_text(pages: DataFrame, key: str = "fetch_id", html: str = "html") -> DataFrame:
    """Uncleaned article text of every page with html, one row per key.

    Repeated fetches are dropped after each page is reduced to its text,
    the smallest form it takes, so only texts cross the shuffle.
    """
    return (article_structure(pages, key, html, distinct=False)
            .select(key, main_text(F.col("sentences")).alias("text"))
            .dropDuplicates([key]))


def host_template_blocks(pages: DataFrame, min_pages: int = 3,
                         min_share: float = 0.2) -> DataFrame:
    """Block texts repeated across a host's pages: the site template.

    A (host, text) pair is reported when it occurs on at least ``min_pages``
    distinct fetches of the host and on at least ``min_share`` of the host's
    fetches with html. Both counts are partial aggregates, so a host holding
    a large share of all pages does not land in one task.
    """
    with_html = pages.where(F.col("html").isNotNull())
    hosts = (with_html.select("fetch_id", "host").dropDuplicates(["fetch_id"])
             .groupBy("host").agg(F.count("*").alias("host_pages")))
    blocks = explode_elements(page_structure(pages, carry=("host",)),
                              F.array_distinct(F.transform("blocks", lambda b: b["text"])),
                              ("host",), "text")
    counts = blocks.groupBy("host", "text").agg(F.count("*").alias("pages"))
    return (counts.join(hosts, "host")
            .withColumn("share", F.col("pages") / F.col("host_pages"))
            .where((F.col("pages") >= min_pages) & (F.col("share") >= min_share))
            .select("host", "text", "pages", "share"))


def extraction_health_by_host(pages: DataFrame) -> DataFrame:
    """Per host: how often extraction finds article text, and how much.

    Over distinct fetches with html: ``pages`` counts them, ``empty`` those
    whose main text is '', ``empty_share`` their share, and ``avg_words`` the
    mean word count of the main text. A host whose template defeats the
    block rules shows up with a high empty share or very few words.
    """
    texts = (article_structure(pages, distinct=False)
             .select("fetch_id", main_text(F.col("sentences")).alias("text"))
             .dropDuplicates(["fetch_id"]))
    hosts = pages.where(F.col("html").isNotNull()).select("fetch_id", "host") \
        .dropDuplicates(["fetch_id"])
    words = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "[ \n]")))
    return (texts.join(hosts, "fetch_id")
            .groupBy("host")
            .agg(F.count("*").alias("pages"),
                 F.sum((F.col("text") == "").cast("long")).alias("empty"),
                 F.avg(words).alias("avg_words"))
            .withColumn("empty_share", F.col("empty") / F.col("pages"))
            .select("host", "pages", "empty", "empty_share", "avg_words"))
