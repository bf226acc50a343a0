"""newsloom: ingest news articles at scale with Spark DataFrames.

Search parameters become API requests, the JSON responses become one row per
article, each article's page is matched to a stored download, its main text
is separated from menus, ads and comments, the text is cleaned, and the
result is appended or upserted into an article table.

Every stage is a function from DataFrame to DataFrame (or Column to Column)
built from Spark's own expressions, so Catalyst can prune, push down and
pipeline the whole job. Python runs on executors only for HTTP and for HTML
character-reference decoding, both in Arrow batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
