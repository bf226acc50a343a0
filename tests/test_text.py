"""Text cleaning: hand-derived vectors, a brute-force edge strip, and properties."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsloom.functions import text as T

# (input, expected) pairs for the full cleaning, derived by hand from the six
# steps run in order.
CLEANING_VECTORS = [
    ("  a   b  ", "a b"),
    ("a\r\n\tb", "a b"),
    ("a\x0bb", "a b"),
    ("\x01 a \x02", "a"),
    ("a\x01b", "ab"),
    ("a \x01 b", "a  b"),
    ("caf\xe9", "caf"),
    ("a \N{EM DASH} b", "a  b"),
    ("\xe9 a \xe9", " a "),
    ("a\xa0b", "ab"),
    ("a \N{LINE SEPARATOR}b", "ab"),
    ("a \x01 \x85 b", "a b"),
    ("a\x7fb", "ab"),
    ("a\N{GRINNING FACE}b", "ab"),
    ("it\\xe2\\x80\\x99s", "its"),
    ("\\xZZ \\X41", "\\xZZ \\X41"),
    ("\\x\\x4141", "\\x41"),
    ("\\x\xe941", ""),
    ("", ""),
    (" \t\n", ""),
    (None, None),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("o")).orderBy("i").collect()
    return [r.o for r in rows]


def test_clean_text_vectors(spark):
    got = _apply(spark, T.clean_text, [v for v, _ in CLEANING_VECTORS])
    assert got == [e for _, e in CLEANING_VECTORS]


def _six_steps(s):
    """The six cleaning steps literally, in Python, as a brute-force check."""
    if s is None:
        return None
    s = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", s)
    s = re.sub(r"[\x09-\x0d ]+", " ", s)
    s = "".join(c for c in s if c >= " ")
    s = _strip_edges(s)
    s = re.sub(r"[^\x20-\x7e]", "", s)
    return re.sub(r"\\x[0-9A-Fa-f]{2}", "", s)


def _strip_edges(s):
    """Delete whitespace runs that end at a line end, scanning left to right."""
    ws, ends = "\t\n\x0b\f\r ", "\n\r\x85\u2028\u2029"
    out, i = [], 0
    while i < len(s):
        if s[i] in ws:
            j = i
            while j < len(s) and s[j] in ws:
                j += 1
            k = j
            while k > i and not (k == len(s) or s[k] in ends):
                k -= 1
            if k > i:
                i = k
                continue
        out.append(s[i])
        i += 1
    return re.sub(r"^[\t\n\x0b\f\r ]+", "", "".join(out))


TEXTS = st.text(alphabet=st.sampled_from(
    list(" \t\n\r\x0b\x0c\x01\x1f\x7f\x85\xa0\u2028\u2029ab.\\xXe9\xe9\U0001F600")), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_clean_text_matches_six_steps(spark, texts):
    got = _apply(spark, T.clean_text, texts)
    assert got == [_six_steps(t) for t in texts]
    for out, src in zip(got, texts):
        assert all(" " <= c <= "~" for c in out) and len(out) <= len(src)


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_strip_edges_brute_force(spark, texts):
    assert _apply(spark, T.text_strip_edges, texts) == [_strip_edges(t) for t in texts]


@pytest.mark.parametrize("fn,src,expected", [
    (T.text_trim, "\x00 a b\t\x20", "a b"),
    (T.text_trim, "\xa0a\xa0", "\xa0a\xa0"),
    (T.text_collapse_whitespace, " a\u00a0 \t b ", " a\u00a0 b "),
    (T.text_drop_controls, "a\tb\x7f\x1f", "ab\x7f"),
    (T.text_printable_ascii, "café \U0001F600!", "caf !"),
    (T.text_drop_hex_escapes, "\\x\\x4141 \\X41 \\xg1", "\\x41 \\X41 \\xg1"),
    (T.text_strip_edges, "  a \r\n b \u2028c  ", "a\n b\u2028c"),
])
def test_single_steps(spark, fn, src, expected):
    assert _apply(spark, fn, [src, None]) == [expected, None]


def test_strip_edges_of_long_blank_runs_takes_linear_time(spark):
    text = "a" + " " * 300_000 + "b" + " " * 300_000 + "\nc"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.text_strip_edges("t")).first()[0] == "a" + " " * 300_000 + "b\nc"
