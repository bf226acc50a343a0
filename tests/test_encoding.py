"""The encoding of downloaded pages."""

from __future__ import annotations

import pyarrow as pa
import pytest

from newsloom.functions.encoding import decode_page, few_at_a_time

PAGE = "<p>Café, naïve, 10 % off</p>"


@pytest.mark.parametrize(("data", "said", "encoding"), [
    (b"\xff\xfe" + PAGE.encode("utf-16-le"), "text/html; charset=UTF-8", "utf-16le"),
    (b"\xfe\xff" + PAGE.encode("utf-16-be"), "text/html; charset=UTF-8", "utf-16be"),
    (b"\xef\xbb\xbf" + PAGE.encode(), "text/html; charset=latin1", "utf-8"),
    (PAGE.encode("cp1252"), "text/html; charset=ISO-8859-1", "windows-1252"),
    (PAGE.encode("gb18030"), 'text/html; charset="gb2312"', "gb18030"),
    (PAGE.encode(), "text/html; charset=no-such-name", "utf-8"),
    (PAGE.encode(), "text/html; charset=base64", "utf-8"),
    (PAGE.encode(), None, "utf-8"),
])
def test_pages_are_read_in_their_own_encoding(data, said, encoding):
    assert decode_page(data, said) == (encoding, PAGE)


def test_a_page_may_name_its_encoding_itself():
    page = f'<head><meta name="x"><META http-equiv="Content-Type" content="text/html; charset=GBK">{PAGE}'
    assert decode_page(page.encode("gb18030"), "text/html") == ("gb18030", page)
    page = f'<meta charset="utf-16">{PAGE}'
    assert decode_page(page.encode(), "text/html; charset=x") == ("utf-8", page)
    assert decode_page(b"\xff", "text/html; charset=utf-8") == ("utf-8", "�")
    assert decode_page(b"", None) == ("utf-8", "")


def test_a_task_reads_few_pages_at_a_time():
    columns = pa.array([b"x"] * 1000), pa.array(["text/html"] * 1000)
    parts = list(few_at_a_time(iter([columns, columns])))
    assert sum(len(bodies) for bodies, _ in parts) == 2000
    assert max(len(bodies) for bodies, _ in parts) <= 256
