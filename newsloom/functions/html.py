"""HTML character-reference decoding, the one step Spark has no built-in for.

Named references come from the full HTML5 table, so decoding runs in Python
on executors. It takes a whole page's text pieces per call in Arrow batches;
only pieces with '&' become Python strings, the others stay in Arrow.
"""

from __future__ import annotations

import html
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.arrow_udf(ArrayType(StringType()))
def decode_references(pieces: pa.Array) -> pa.Array:
    """Decode every named or numeric character reference once, per element."""
    text = pieces.values
    found = pc.fill_null(pc.match_substring(text, "&"), False)
    decoded = pa.array([html.unescape(p) for p in text.filter(found).to_pylist()], text.type)
    return pa.ListArray.from_arrays(pieces.offsets, pc.replace_with_mask(text, found, decoded),
                                    mask=pieces.is_null() if pieces.null_count else None)


def decode_pieces(c: Column) -> Column:
    """Column wrapper: array<string> in, decoded array<string> out."""
    return decode_references(c)
