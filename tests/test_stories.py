"""Stories over time: events kept apart, the same grouping however reports are cut into batches."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from newsloom.operators.duplicates import shingle_digests
from newsloom.operators.stories import _followed, follow_stories

START = dt.datetime(2026, 3, 1)
SCHEMA = "report_id string, published timestamp, text string"


def invented(seed, words):
    draw = random.Random(seed)
    return ["".join(draw.choices("aeiklmnorst", k=6)) for _ in range(words)]


def reports():
    """Made-up events of one to three days: each report holds four of six passages in its own order."""
    draw, rows = random.Random(3), []
    for event in range(30):
        passages = [" ".join(invented(f"{event} {i}", 12)) for i in range(6)]
        begin = START + dt.timedelta(hours=draw.uniform(0, 300))
        rows += [(f"e{event} r{i}", begin + dt.timedelta(hours=draw.uniform(0, 40)),
                  " ".join(draw.sample(passages, 4))) for i in range(6)]
    return sorted(rows, key=lambda r: r[1])


def grouping(rows):
    assert len({r.report_id for r in rows}) == len(rows)
    return {r.report_id: r.story_id for r in rows}


def test_one_batch_or_several_give_the_same_stories(spark, tmp_path):
    rows = reports()
    whole = grouping(follow_stories(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"), 0).collect())
    assert all(story.split()[0] == report.split()[0] for report, story in whole.items())
    assert len(set(whole.values())) == 30 and len(whole) == 180
    for i in range(4):
        # Each batch also repeats a report of the one before.
        part = spark.createDataFrame(rows[max(0, i * 45 - 1):i * 45 + 45], SCHEMA)
        parts = follow_stories(part, str(tmp_path / "b"), i)
    assert grouping(parts.collect()) == whole
    assert grouping(follow_stories(part, str(tmp_path / "b"), 3).collect()) == whole
    kept = spark.read.parquet(str(tmp_path / "b" / "open" / "batch_id=3")).collect()
    assert 0 < len(kept) < 180
    assert min(r.published for r in kept).date() >= rows[-1][1].date() - dt.timedelta(days=3)


def test_closed_stories_and_odd_reports(spark, tmp_path):
    text, day = " ".join(invented("x", 40)), dt.timedelta(days=1)
    rows = [("a", START, text), ("b", START + 2 * day, text), ("c", START + 4.9 * day, text),
            ("d", START + 8 * day, text), ("e", START, None), ("f", START, "few words"),
            ("g", START, ""), (None, START, text), ("h", None, text), ("a", START, text)]
    found = follow_stories(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"), 0)
    assert grouping(found.collect()) == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f",
                                         "g": "g"}
    nothing = spark.createDataFrame([], SCHEMA)
    assert follow_stories(nothing, str(tmp_path / "b"), 0).count() == 0
    assert follow_stories(nothing, str(tmp_path / "b"), 1).count() == 0


def rows_moved(node, seen):
    """Rows written by the shuffles of a finished plan; a shuffle that is read twice counts once."""
    kind = node.getClass().getSimpleName()
    if kind == "ReusedExchangeExec":
        return 0
    written = node.metrics().get("shuffleRecordsWritten") if kind == "ShuffleExchangeExec" else None
    below = [node.children().apply(i) for i in range(node.children().size())]
    if kind == "AdaptiveSparkPlanExec":
        below = [node.executedPlan()]
    elif kind.endswith("QueryStageExec"):
        below = [node.plan()]
    seen.append(kind)
    return (written.get().value() if written else 0) + sum(rows_moved(b, seen) for b in below)


def test_a_report_is_not_moved_for_every_open_day(spark):
    texts = (spark.createDataFrame(reports(), SCHEMA)
             .select("report_id", "published", shingle_digests(F.col("text")).alias("shingles")).checkpoint())
    found, seen = _followed(texts, texts.limit(0)), []
    assert 100 < len(found.collect()) < 180
    moved = rows_moved(found._jdf.queryExecution().executedPlan(), seen)
    # 32 values a report, some of them in two groups, and the pairs found by them.
    assert "ShuffleExchangeExec" in seen and 32 * 180 < moved < 80 * 180
