"""A plain-Python, one-page-at-a-time statement of the extraction rules.

It is slow and single-machine on purpose: the tests use it as an
independent brute-force check of the Spark operators on small pages.
"""

from __future__ import annotations

import html as htmllib
import re

BLOCK = ("p|div|br|h1|h2|h3|h4|h5|h6|li|ul|ol|table|tr|td|th|article|section|aside|header|"
         "main|figure|figcaption|blockquote|pre|form|body|html")
ATTRS = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|(?!["'])[^\s>]*))*"""
DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|head|nav|footer)(?=[\s/>])" + ATTRS
                     + r">.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"</?([A-Za-z][^\s/>]*)" + ATTRS + r">|<![^>]*>|<\?[^>]*>")
BLOCK_NAME = re.compile(f"^(?:{BLOCK})$", re.I)
WS = re.compile(r"[\t\n\x0b\f\r ]+")
COMMENTS = re.compile(r"^([0-9]+ )?comments?$", re.I)
CLAUSE = re.compile(r"(^| )([^ ]*[^ ,.:;!?] ){4}[^ ]*[,.:;!?]( |$)")


def _norm(s: str) -> str:
    return WS.sub(" ", s).strip(" ")


def blocks(page: str) -> tuple[str | None, list[dict]]:
    """Title and blocks (text, words, link_words) of one page."""
    m = re.search(r"<title(?=[\s/>])" + ATTRS + r">(.*?)(?:</title\s*>|\Z)", page, re.S | re.I)
    title = _norm(htmllib.unescape(m.group(1))) if m else None
    body = DROPPED.sub("", page)
    pieces, cur, in_link = [], [], False
    pos = 0
    for t in TAG.finditer(body):
        cur.append((body[pos:t.start()], in_link))
        pos = t.end()
        name = (t.group(1) or "").lower()
        if name == "a":
            in_link = not t.group(0).startswith("</")
        elif BLOCK_NAME.match(name):
            pieces.append(cur)
            cur = []
    cur.append((body[pos:], in_link))
    pieces.append(cur)
    out = []
    for piece in pieces:
        chars = []
        for text, link in piece:
            for ch in htmllib.unescape(text) if "&" in text else text:
                chars.append((ch, link))
        raw = "".join(c for c, _ in chars)
        text = _norm(raw)
        if not text:
            continue
        words = text.split(" ")
        link_words, prev_space = 0, True
        for ch, link in chars:
            is_space = ch in "\t\n\x0b\f\r "
            if not is_space and prev_space and link:
                link_words += 1
            prev_space = is_space
        out.append({"block_no": len(out) + 1, "text": text, "words": len(words),
                    "link_words": link_words})
    return title, out


def classify(bs: list[dict]) -> list[bool]:
    labels = []
    for i, b in enumerate(bs):
        p = bs[i - 1] if i > 0 else {"words": 0, "link_words": 0}
        n = bs[i + 1] if i + 1 < len(bs) else {"words": 0, "link_words": 0}
        w, lw = b["words"], b["link_words"]
        if 3 * lw > w:
            labels.append(False)
        elif 9 * p["link_words"] <= 5 * p["words"]:
            labels.append(w > 16 or n["words"] > 15 or p["words"] > 4)
        else:
            labels.append(w > 40 or n["words"] > 17)
    return labels


def select(title, bs, labels):
    cut = next((i for i, b in enumerate(bs) if COMMENTS.match(b["text"])), len(bs))
    bs, labels = bs[:cut], labels[:cut]
    content = [b for b, ok in zip(bs, labels) if ok]
    if not content:
        return []
    runs, cur = [], [content[0]]
    for b in content[1:]:
        if b["block_no"] - cur[-1]["block_no"] <= 2:
            cur.append(b)
        else:
            runs.append(cur)
            cur = [b]
    runs.append(cur)
    best = max(runs, key=lambda r: (sum(b["words"] for b in r), -runs.index(r)))
    start, end = best[0]["block_no"], best[-1]["block_no"]
    if title is not None:
        names = {title, *re.split(r" - | \| | : ", title)}
        earlier = [b["block_no"] for b in bs if b["block_no"] < start and b["text"] in names]
        if earlier:
            start = max(earlier)
    return [b for b in content if start <= b["block_no"] <= end]


def main_text(page: str) -> str:
    title, bs = blocks(page)
    kept = [b for b in select(title, bs, classify(bs)) if CLAUSE.search(b["text"])]
    return "\n".join(b["text"] for b in kept)
