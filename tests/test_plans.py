"""Physical-plan shape: Python only where intended, and pruned scans."""

from __future__ import annotations

import datetime as dt

from newsloom.operators import labels as L
from newsloom.plans import ingest as I
from newsloom.plans import jobs


def _explain(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_cleaning_runs_without_python(spark, sf001):
    text = _explain(jobs.clean_text(spark, sf001))
    assert "Python" not in text
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in text


def test_extraction_has_one_batched_python_step(spark, sf001):
    text = _explain(jobs.extract_main_text(spark, sf001))
    assert text.count("ArrowEvalPython (") == 1
    assert "BatchEvalPython" not in text


def test_reports_read_only_needed_columns(spark, sf001):
    text = _explain(jobs.fetch_status_by_host(spark, sf001))
    assert "content_type" not in text and "fetched_at" not in text


def _longest_filter(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return max([len(line) for line in plan.split("\n") if "Filter" in line] or [0])


def test_unnesting_does_not_copy_array_expressions_into_filters(spark, sf001):
    # An inferred size filter pushed through the block-selection projections
    # would inline the whole chain of array expressions (tens of kilobytes).
    for job in (jobs.select_article_blocks, jobs.sentence_blocks, jobs.classify_blocks,
                jobs.host_template_blocks, jobs.flatten_articles, jobs.query_match_rate):
        assert _longest_filter(job(spark, sf001)) < 500, job.__name__


def test_response_bodies_are_parsed_once(spark, sf001):
    for job in (jobs.flatten_articles, jobs.articles_per_query):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1, job.__name__
    # Enrichment needs the articles twice and reads stored ones.
    plan = jobs.enrich_articles(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "from_json(" not in plan


def test_enrichment_and_labels_extract_only_the_pages_they_need(spark, sf001):
    for rows in (jobs.enrich_articles(spark, sf001), L.labelled_blocks(
            jobs._pages(spark, sf001), spark.read.parquet(f"{sf001}/block_labels.parquet"))):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("LeftSemi, (fetch_id") > plan.index("ArrowEvalPython")


def test_incremental_runs_extract_only_the_pages_they_need(spark, sf001):
    """The pages are cut down to the wanted fetches below the Python step."""
    rows = I.incremental_articles(jobs._responses(spark, sf001), jobs._pages(spark, sf001),
                                  dt.datetime(2026, 3, 1))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi, (fetch_id") > plan.index("ArrowEvalPython")
