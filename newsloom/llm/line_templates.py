"""Lines that recur across documents, as they are or as templates.

A line's place is its number of tokens, which single spaces part, and its first three tokens,
whatever numbers these hold. Of the tokens after these, the ones that a given share of the texts at
the place have at the same position are constant and all others variable; what a line looks like
after that is its template. As a place may hold a common template and rare ones, several shares are
tried. Only lines in crowded places are taken apart into tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.bitmaps import bitmap_of, matched, slot_of
from newsloom.llm.columns import carried
from newsloom.llm.storage import stored_table

LEAST_TEXTS = 4
LEADING = 3
LEAST_CONSTANT = 0.6
SHARES = (0.5, 0.2, 0.05)
LONG_WORDS = 50
COPY_SHARE = 0.8
RUN_WORDS = 5


def _words(text: str) -> Column:
    return F.regexp_count(text, F.lit(r"[^ \t-\r]+"))


def _templates(lines: DataFrame, least_texts: int) -> DataFrame:
    """The templates of each line, as ``group``; ``shared`` words stand in runs without a variable."""
    kept = ["digest", "at", "place", "crowd", "doc_id", "size", "words"]
    token = F.when(F.col("word").rlike("[0-9]"), F.lit(0)).otherwise(F.xxhash64("word"))
    spots = (lines.where("later IS NOT NULL")
             .select(*kept, F.posexplode(F.split("later", " ")).alias("spot", "word"))
             .select(*kept, "spot", token.alias("token")))
    held = (spots.where("token <> 0").groupBy("place", "spot", "token")
            .agg(F.count_distinct("digest").alias("texts"), F.first("crowd").alias("crowd"))
            .where(F.col("texts") >= F.greatest(F.lit(least_texts), SHARES[-1] * F.col("crowd")))
            .select("place", "spot", "token", (F.col("texts") / F.col("crowd")).alias("share")))
    held = stored_table(held, "constant-tokens")
    shapes = [F.struct(F.count_if(F.col("share") >= s).alias("constants"), F.bit_xor(
        F.when(F.col("share") >= s, F.xxhash64("spot", "token"))).alias("shape")) for s in SHARES]
    constants = F.col("shape.constants")
    return (spots.join(held, ["place", "spot", "token"], "left").groupBy("digest", "at")
            .agg(*[F.first(c).alias(c) for c in kept[2:]], F.count("*").alias("tokens"),
                 F.array(*shapes).alias("shapes"))
            .withColumn("shape", F.explode(F.array_distinct("shapes")))
            .where(constants >= LEAST_CONSTANT * F.col("tokens"))
            .select("digest", "at", "doc_id", "size", "words", F.lit(False).alias("exact"),
                    F.greatest(F.lit(0), F.col("words") - RUN_WORDS * (F.col("tokens") - constants))
                    .alias("shared"), F.xxhash64("place", "shape.shape").alias("group")))


def _crowded_lines(docs: DataFrame, least_texts: int) -> DataFrame:
    """Every line whose place another text shares, once for each different text.

    Lines are taken apart in the tasks that read them. Of other lines only a hash of the
    place is moved between machines. ``later`` is what follows the leading tokens, null
    in places that fewer than ``least_texts`` texts share.
    """
    leading = F.regexp_replace(F.substring_index("line", " ", LEADING), "[0-9]+", "0")
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))

    def lines(*columns: Column | str) -> DataFrame:
        # What belongs to a whole text is computed before its lines are rows of their own.
        texts = docs.where("text IS NOT NULL").select(
            F.unhex(F.md5("text")).alias("digest"), *columns, F.split("text", "\n").alias("lines"))
        return (texts.select(*[c for c in texts.columns if c != "lines"],
                             F.posexplode_outer("lines").alias("at", "line"))
                .where(F.col("line").rlike(r"[^ \t-\r]"))
                .withColumn("place", F.xxhash64(spaces, leading)))

    crowded = stored_table(lines().select("place", "digest").distinct().groupBy("place")
                           .agg(F.count("*").alias("crowd")).where("crowd > 1"), "places")
    slot = slot_of(F.col("place"), crowded.count()).alias("slot")
    bitmap = stored_table(bitmap_of(crowded.select(slot)), "crowded-places")
    later = F.when(spaces >= LEADING, F.substring(
        "line", F.length(F.substring_index("line", " ", LEADING)) + 2, F.length("line")))
    numbers = (matched(lines("doc_id", _words("text").alias("size")).withColumn("slot", slot), bitmap)
               .where("matched")
               .select("digest", "at", "doc_id", "size", "place", _words("line").alias("words"),
                       F.xxhash64("line").alias("group"), later.alias("later")))
    return (numbers.join(crowded, "place").groupBy("digest", "at")
            .agg(F.min("doc_id").alias("doc_id"),
                 *[F.first(c).alias(c) for c in ("place", "crowd", "size", "words", "group")],
                 F.first(F.when(F.col("crowd") >= least_texts, F.col("later"))).alias("later")))


def recurring_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Lines that stand in an earlier text too: ``digest`` of the text, ``at`` (line number).

    ``recurs`` tells whether the line or a template of it is in ``least_texts``
    different texts, or a line of 50 words or more in two. Lines in the text with
    the smallest ``doc_id`` aren't listed, so one remains. ``source`` is the text
    that has the line first, with its ``size`` in words and the ``shared`` words.
    """
    lines = stored_table(_crowded_lines(docs, least_texts), "crowded-lines")
    found = stored_table(
        lines.select("digest", "at", "doc_id", "size", "words", F.lit(True).alias("exact"),
                     F.col("words").alias("shared"), "group")
        .unionByName(_templates(lines, least_texts)), "line-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "size"))
    # As a table of its own, so that Spark can split a group that holds very many lines.
    known = stored_table(found.groupBy("group").agg(F.count_distinct("digest").alias("texts"),
                                                    first.alias("first")).where("texts > 1"),
                         "recurring-groups")
    recurs = ((F.col("texts") >= least_texts)
              | (F.col("exact") & (F.col("words") >= LONG_WORDS)))
    source = F.struct("shared", F.col("first.digest").alias("digest"),
                      F.col("first.size").alias("size"))
    return (found.join(known, "group").where(F.col("digest") != F.col("first.digest"))
            .where(F.col("exact") | recurs).groupBy("digest", "at")
            .agg(F.bool_or(recurs).alias("recurs"), F.first("size").alias("size"),
                 F.max(source).alias("source")))


def _without(text: str, drop: str) -> Column:
    """``text`` without the lines whose numbers are in ``drop``, a sorted array.

    The pieces between dropped lines are copied as wholes, so the time grows with the
    number of lines and not with its square.
    """
    start = lambda i: F.when(i == 0, 1).otherwise(F.get(drop, i - 1) + 2)
    end = lambda i, lines: F.coalesce(F.get(drop, i), F.size(lines))

    def rest(lines: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(0), F.size(drop)),
                             lambda i: F.slice(lines, start(i), end(i, lines) + 1 - start(i)))
        return F.array_join(F.flatten(pieces), "\n")

    # An array of one element makes Spark split the text once, not once for each piece.
    return F.get(F.transform(F.array(F.split(text, "\n")), rest), 0)


def drop_recurring_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``dropped_lines``, their number.

    ``docs`` needs ``doc_id`` and ``text``. One text keeps each recurring line.
    A text that shares at least four fifths of all words with one and the same
    other text is a copy of it rather than a text with boilerplate; it stays
    whole, for a search for near-duplicates to judge. Exact copies of a text are
    treated alike. Null texts stay null; a text without recurring lines stays as
    it is. Further columns are carried along; one named ``dropped_lines`` is
    replaced.
    """
    shared = F.sum("source.shared")
    either = F.first("size") + F.first("source.size") - shared
    drops = (recurring_lines(docs.select("doc_id", "text"), least_texts)
             .groupBy("digest", F.col("source.digest").alias("other"))
             .agg(F.collect_list(F.when(F.col("recurs"), F.col("at"))).alias("drop"),
                  (shared >= COPY_SHARE * either).alias("copy"))
             .groupBy("digest").agg(F.flatten(F.collect_list("drop")).alias("drop"),
                                    F.bool_or("copy").alias("copy"))
             .where(~F.col("copy") & (F.size("drop") > 0))
             .select("digest", F.array_sort("drop").alias("drop")))
    drops = stored_table(drops, "dropped-lines")
    rest = _without("text", "drop")
    partly = F.col("drop").isNotNull()
    columns = [c for c in docs.columns if c != "dropped_lines"]
    there, back = carried([c for c in columns if c != "text"])
    return (docs.select("text", *there, F.unhex(F.md5("text")).alias("digest"))
            .join(drops, "digest", "left")
            .select(*[F.when(partly, rest).otherwise(F.col("text")).alias("text")
                      if c == "text" else back[c] for c in columns],
                    F.when(partly, F.size("drop")).otherwise(0).alias("dropped_lines")))
