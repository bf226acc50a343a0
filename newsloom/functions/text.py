"""Text cleaning as native Column expressions.

The cleaning applied to descriptions and page text is six steps in a fixed
order: trim, collapse whitespace, drop control characters, strip whitespace
before line ends, keep printable ASCII and drop literal byte escapes. Run in
that order, the six steps reduce to the four passes of
``clean_text``. Each step is also available alone.

All patterns are Java regular expressions evaluated by Spark inside
whole-stage code generation; no Python runs per row. Null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 at either end of the text.
EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A run of tab, LF, VT, FF, CR or space.
ASCII_WHITESPACE_RUN = r"[\x09-\x0D ]+"
# Characters below U+0020.
CONTROL_CHARS = r"[\x00-\x1F]"
# Whitespace before a line end (LF, CR, U+0085, U+2028, U+2029 or the end). A match
# starts only where a run of blanks does, so long runs take linear time.
WHITESPACE_BEFORE_LINE_END = r"(?<![\x09-\x0D ])[\x09-\x0D ]+(?=[\n\r\x{85}\x{2028}\x{2029}]|\z)"
LEADING_WHITESPACE = r"^[\x09-\x0D ]+"
# Anything outside printable ASCII U+0020..U+007E.
NOT_PRINTABLE_ASCII = r"[^\x20-\x7E]"
# A literal backslash, lower-case x and two hex digits, such as \xe2.
HEX_ESCAPE = r"\\x[0-9A-Fa-f]{2}"
# Unicode line ends with the run of U+0000..U+0020 before them, or any
# non-printable character: what the edge strip and ASCII filter delete once
# trimming and collapsing have run.
LINE_END_OR_NOT_PRINTABLE = (
    r"[\x00-\x20]*[\x{85}\x{2028}\x{2029}]|[^\x20-\x7E]")
# The same deletion in two parts: a Unicode line end with the blanks before
# it, then any character outside printable ASCII.
UNICODE_LINE_END = r"[\x{85}\x{2028}\x{2029}]"
BLANKS_AND_LINE_END = r"[\x00-\x20]*[\x{85}\x{2028}\x{2029}]"
# The characters U+0000..U+0020, for Spark's native trim.
EDGE_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(s: str) -> Column:
    return F.lit(s)


def text_trim(c: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends (native trim, no regex)."""
    return F.btrim(_col(c), _lit(EDGE_CHARS))


def text_collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(_col(c), _lit(ASCII_WHITESPACE_RUN), _lit(" "))


def text_drop_controls(c: Column | str) -> Column:
    """Delete every character below U+0020."""
    return F.regexp_replace(_col(c), _lit(CONTROL_CHARS), _lit(""))


def text_strip_edges(c: Column | str) -> Column:
    """Delete whitespace before each line end, then at the start of the text."""
    stripped = F.regexp_replace(_col(c), _lit(WHITESPACE_BEFORE_LINE_END), _lit(""))
    return F.regexp_replace(stripped, _lit(LEADING_WHITESPACE), _lit(""))


def text_printable_ascii(c: Column | str) -> Column:
    """Keep only printable ASCII (U+0020..U+007E); 'café' becomes 'caf'."""
    return F.regexp_replace(_col(c), _lit(NOT_PRINTABLE_ASCII), _lit(""))


def text_drop_hex_escapes(c: Column | str) -> Column:
    """Delete literal byte escapes such as ``\\xe2`` in one left-to-right pass."""
    return F.regexp_replace(_col(c), _lit(HEX_ESCAPE), _lit(""))


def clean_text(c: Column | str, ascii_only: bool = True) -> Column:
    """The full cleaning of descriptions and page text, as four passes.

    The first pass is Spark's native trim; the others are regular
    expressions.

    1. trim characters up to U+0020 at both ends;
    2. collapse ASCII whitespace runs to one space;
    3. delete Unicode line ends with the blanks before them, and everything
       outside printable ASCII (``ascii_only=False`` keeps non-ASCII text and
       runs the single steps instead, without the ASCII filter);
    4. delete literal byte escapes.

    There is no final trim, so 'a \\u0001 b' becomes 'a  b'.
    """
    if not ascii_only:
        out = text_collapse_whitespace(text_trim(c))
        return text_drop_hex_escapes(text_strip_edges(text_drop_controls(out)))
    out = text_trim(c)
    out = F.regexp_replace(out, _lit(ASCII_WHITESPACE_RUN), _lit(" "))
    # Pass 3 as two cheap scans: an alternation that starts with a star is
    # tried at every position, while a plain class is found by a fast scan.
    # Deleting blanks before line ends first and then every non-printable
    # character removes exactly what LINE_END_OR_NOT_PRINTABLE removes, and
    # texts without a Unicode line end skip the first scan.
    out = F.when(out.rlike(UNICODE_LINE_END),
                 F.regexp_replace(out, _lit(BLANKS_AND_LINE_END), _lit(""))).otherwise(out)
    out = F.regexp_replace(out, _lit(NOT_PRINTABLE_ASCII), _lit(""))
    return F.regexp_replace(out, _lit(HEX_ESCAPE), _lit(""))


# A run of Unicode whitespace: the ASCII whitespace, the information
# separators U+001C..U+001F, and the Unicode space and line-break characters.
UNICODE_WHITESPACE_RUN = (r"[\x09-\x0D\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")


def collapse_spaces(c: Column | str) -> Column:
    """Trim whitespace (Unicode included) and make inner runs one space.

    Used for matching keys such as headlines and bylines, where a no-break
    space and a space should compare equal.
    """
    out = F.regexp_replace(_col(c), _lit(UNICODE_WHITESPACE_RUN), _lit(" "))
    return F.btrim(out, _lit(" "))
