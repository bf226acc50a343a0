"""Downloaded bytes to text: the encoding a page is really in.

A byte-order mark decides; then what the server says, then what the page says about itself. Names
that nobody knows are passed over, so they never cost a page.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MARKS = ((codecs.BOM_UTF8, "utf-8"), (codecs.BOM_UTF16_LE, "utf-16le"),
         (codecs.BOM_UTF16_BE, "utf-16be"))
# Labels that browsers read as a larger encoding, which holds the named one.
LARGER = {"ascii": "windows-1252", "iso8859-1": "windows-1252", "cp1252": "windows-1252",
          "gb2312": "gb18030", "gbk": "gb18030", "utf-16": "utf-16le", "utf-16-le": "utf-16le",
          "utf-16-be": "utf-16be"}
HEAD_BYTES = 4096
PAGES = 256
_CHARSET = re.compile(r"charset\s*=\s*[\"']?\s*([^\s\"'/>;]+)", re.I)
_META = re.compile(r"<meta\b[^>]*>", re.I)


def known_encoding(label: str | None) -> str | None:
    """The usual name of an encoding; null for names that stand for none."""
    try:
        info = codecs.lookup((label or "").strip())
    except (LookupError, ValueError):
        return None
    return LARGER.get(info.name, info.name) if info._is_text_encoding else None


def page_encoding(data: bytes, content_type: str | None) -> str:
    """The encoding of a page; UTF-8 if nothing names one."""
    for mark, name in MARKS:
        if data.startswith(mark):
            return name
    head = data[:HEAD_BYTES].decode("latin-1")
    said = [content_type or "", *(m[0] for m in _META.finditer(head))]
    for number, text in enumerate(said):
        label = _CHARSET.search(text)
        name = known_encoding(label[1]) if label else None
        if name:
            # An element that can be read as single bytes isn't in UTF-16, whatever it says.
            return "utf-8" if number and name.startswith("utf-16") else name
    return "utf-8"


def decode_page(data: bytes, content_type: str | None) -> tuple[str, str]:
    """The encoding and the text of a page; bytes that don't fit become U+FFFD."""
    name = page_encoding(data, content_type)
    return name, data.decode(name, errors="replace").removeprefix("\ufeff")


def few_at_a_time(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple[list, ...]]:
    """The same rows as Python values, ``PAGES`` at a time, so that memory holds few whole pages."""
    for columns in batches:
        for start in range(0, len(columns[0]), PAGES):
            yield tuple(c.slice(start, PAGES).to_pylist() for c in columns)


@F.arrow_udf(StructType([StructField("encoding", StringType()), StructField("html", StringType())]))
def decoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Encoding and text of each downloaded ``body``; both null without one."""
    for bodies, content_types in few_at_a_time(batches):
        pages = [(None, None) if data is None else decode_page(data, said)
                 for data, said in zip(bodies, content_types, strict=True)]
        yield pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in zip(*pages)],
                                         ["encoding", "html"])
