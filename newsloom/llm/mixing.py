"""Mixing sources to target weights with a proportionate-fair (Pfair) schedule.

Each source's documents are cut into blocks of equal size. A source with weight w may put its
k-th block (from 0) out at time k / w and must do so by (k + 1) / w. Taking, at each step, the
block with the earliest deadline among those released keeps every source less than one block away
from its target share at any time. The schedule repeats after as many steps as the weights have
parts, so only one period of it is worked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.columns import carried

PERIOD = 1000
BLOCK_CHARS = 100_000
SEGMENT_CHARS = 8_000_000


def schedule(sources: DataFrame, period: int = PERIOD) -> DataFrame:
    """The steps of one period that each source gets.

    ``sources`` has ``name`` and ``weight``; there must be few enough to list,
    as there are of anything that has target weights. Returns ``name``,
    ``parts`` (its steps in a period, at least one), ``steps`` (their numbers in
    order) and ``period``, the sum of all parts.
    """
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0)))
    parts = F.greatest(F.round(share * period), F.lit(1)).cast("int").alias("parts")
    listed = (sources.select("name", parts)
              .agg(F.array_sort(F.collect_list(F.struct("name", "parts"))).alias("sources"))
              .withColumn("period", F.aggregate("sources", F.lit(0), lambda n, s: n + s["parts"])))

    def step(state, now):
        total = state["period"]
        due = F.array_min(F.transform(state["sources"], lambda s, i: F.when(
            F.floor(s["done"] * total / s["parts"]) <= now, F.struct(
                F.ceil((s["done"] + 1) * total / s["parts"]).alias("deadline"), i.alias("i")))))
        return F.struct(total.alias("period"), F.transform(state["sources"], lambda s, i: F.struct(
            s["name"].alias("name"), s["parts"].alias("parts"),
            (s["done"] + F.when(i == due["i"], 1).otherwise(0)).alias("done"),
            F.when(i == due["i"], F.concat(s["steps"], F.array(now))).otherwise(s["steps"])
            .alias("steps"))).alias("sources"))

    start = F.struct(F.col("period"), F.transform("sources", lambda s: F.struct(
        s["name"].alias("name"), s["parts"].alias("parts"), F.lit(0).alias("done"),
        F.array().cast("array<int>").alias("steps"))).alias("sources"))
    return (listed.where("period > 0")
            .select("period", F.aggregate(F.sequence(F.lit(0), F.col("period") - 1), start, step)
                    ["sources"].alias("sources"))
            .select("period", F.inline("sources")).drop("done"))


def mix_sources(docs: DataFrame, source: str = "source", smoothing: float = 0.7,
                weights: dict[str | None, float] | None = None, whole: bool = True) -> DataFrame:
    """``docs`` with ``target_weight``, ``block`` and ``slot``: read by ``slot``, the mixture.

    ``docs`` needs ``doc_id``, ``text`` and the ``source`` column. A source's
    target weight is its share of all characters to the power of
    ``smoothing``, so that small sources come up more often than their size
    alone gives. ``weights`` sets them instead, in any unit; sources that it doesn't
    name get the smallest weight that it does. Every row is placed exactly once. Once a source has
    run out, the others go on in their proportions; with ``whole=False`` the mixture ends there, and
    what is left of the other sources is not returned. A null source counts as one of its
    own, a null text as empty; repeated rows each have their place. Further columns
    are carried along, but for those of the three names above, which are replaced.
    """
    added = ("target_weight", "block", "slot")
    there, back = carried([c for c in docs.columns if c not in added])
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    named = docs.select("doc_id", *there, name.alias("name"),
                        size.cast("long").alias("size"))
    totals = named.groupBy("name").agg(F.sum("size").alias("total"))
    weight = F.pow("total", F.lit(smoothing))
    if weights:
        given = F.create_map(*[F.lit(x) for s, w in weights.items()
                               for x in ("" if s is None else f"={s}", float(w))])
        weight = F.coalesce(F.try_element_at(given, F.col("name")), F.lit(float(min(weights.values()))))
    plan = schedule(totals.select("name", weight.alias("weight"))).join(totals, "name")

    def slot(block: Column) -> Column:
        return (F.floor(block / F.col("parts")) * F.col("period")
                + F.get("steps", (block % F.col("parts")).cast("int")))

    end = None if whole else plan.agg(F.min(slot(F.ceil(F.col("total") / BLOCK_CHARS)))).first()[0]
    plan = F.broadcast(plan)

    def in_segments(rows: DataFrame) -> DataFrame:
        """Hot sources are dealt to segments of bounded size, each ordered by one task."""
        return rows.withColumn("segment", F.pmod(F.xxhash64("doc_id", "size"),
                                                  F.ceil(F.col("total") / SEGMENT_CHARS)))

    before = Window.partitionBy("name").orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (in_segments(named.select("name", "doc_id", "size").join(
        F.broadcast(totals), "name")).groupBy("name", "segment").agg(F.sum("size").alias("n"))
        .select("name", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("name", "segment").orderBy(
        F.xxhash64("doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    mixed = (in_segments(named.join(plan, "name")).join(offsets, ["name", "segment"])
             .withColumn("block", F.floor(start / BLOCK_CHARS))
             .select(*back.values(), (F.col("parts") / F.col("period")).alias("target_weight"), "block",
                     slot(F.col("block")).alias("slot")))
    return mixed if end is None else mixed.where(F.col("slot") < end)
