"""Documents with equal text, found by ever closer looks at ever fewer documents.

Texts can only be equal if they have the same length, then the same beginning. Each look at the
table hashes a little more of those texts that some other document still matches; only these are
hashed whole in the end. What a look leaves over is kept as a bitmap of hash values, whose size has a bound,
so that no text is moved between machines. A value that two different texts share by chance costs a
needless look, never a wrong result. Beyond some 100 million documents the bitmap fills up, and more
and more texts are hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.bitmaps import bitmap_of, matched, slot_of
from newsloom.llm.columns import carried
from newsloom.llm.storage import stored_table

PREFIX = 256


def plain_text(text: Column | str) -> Column:
    """``text`` with a single space for every run of ASCII white space; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Plain replacements search bytes, many times faster than a regular expression tries characters.
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    # No line end is left, so one can mark the second space of every pair. It goes with a space after it.
    for found, instead in (("  ", " \n"), ("\n ", ""), ("\n", "")):
        text = F.replace(text, F.lit(found), F.lit(instead))
    return text


def _shared(slots: DataFrame) -> DataFrame:
    """A bitmap of the values of ``slot`` that more than one row has."""
    return bitmap_of(slots.groupBy("slot").count().where("count > 1"))


def mark_exact_copies(docs: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``; needs ``doc_id`` and ``text``.

    Texts are equal if they differ in white space only; null counts as empty.
    ``keep_id`` is the smallest ``doc_id`` of the rows with an equal text and
    ``group_size`` their number; ``kept`` tells whether a row has that id. Rows that
    repeat an id are one document and share its fate. Rows without an id stay only if no
    equal text has one. Further columns are carried along; those named like a
    result are replaced. ``keep`` names the columns to carry, by default all.

    The texts are read twice: for their lengths and beginnings, and to hash those that are still
    alike. The second time, digests are stored together with the carried columns, so a
    caller that has no more use for the texts leaves them out of ``keep``.
    """
    results = ("keep_id", "group_size", "kept")
    columns = docs.columns if keep is None else keep
    there, back = carried([c for c in columns if c not in results])
    rows = docs.count()
    slot = lambda *parts: slot_of(F.xxhash64(*parts), rows)
    length, start = F.length("plain"), F.substring("plain", 1, PREFIX)
    plain = docs.select(plain_text("text").alias("plain"), F.col("doc_id").alias("id"), *there)
    looks = stored_table(plain.select(slot(length).alias("slot"), slot(length, start)
                                      .alias("next")), "beginnings")
    alike = matched(looks, _shared(looks)).where("matched").select(F.col("next").alias("slot"))
    alike = stored_table(_shared(alike), "shared-beginnings")
    known = matched(plain.withColumn("slot", slot(length, start)), alike)
    # Rows that match nothing may still share a slot by chance, so they never form a group. Their
    # slot only spreads them over the tasks of the join.
    digest = F.when(F.col("matched"), F.sha2("plain", 256)).otherwise(F.col("slot").cast("string"))
    known = stored_table(known.withColumn("digest", digest).drop("plain", "slot"), "digests")
    groups = stored_table(known.where("matched").groupBy("digest")
                          .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
                          .where("group_size > 1"), "copies")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (known.join(groups, "digest", "left")
            .select(*back.values(), keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    keep.eqNullSafe(F.col("id")).alias("kept")))
