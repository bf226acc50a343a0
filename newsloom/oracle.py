"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each statement runs over views named as the tables and computes, by a
different route (DuckDB's JSON functions and RE2 regexes instead of Spark's
parsers and Java regexes), the rows of the job of the same name. The tests
run both and compare. Jobs whose result depends on page extraction,
sketches, sampling or model training have no entry here; they are tested
against brute-force Python versions instead.
"""

from __future__ import annotations

# Article elements of every response row (repeats kept): JSON-object bodies
# with an 'articles' array, one row per element with its 0-based position.
_ELEMENTS_TEMPLATE = """
objs AS (
  SELECT * FROM (
    SELECT r.*, CASE WHEN {has_articles} THEN json_extract(r.body, '$.articles') END AS arr
    FROM api_responses r) WHERE arr IS NOT NULL
),
elements AS (
  SELECT o.response_id, o.request_id, o.requested_at, CAST(p.pos AS INTEGER) AS pos,
         json_extract(o.arr, '$[' || p.pos || ']') AS e
  FROM objs o, LATERAL (SELECT unnest(range(CAST(json_array_length(o.arr) AS BIGINT))) AS pos) p
),
flat AS (
  SELECT response_id, request_id, requested_at, pos,
         json_extract_string(e, '$.author') AS author,
         json_extract_string(e, '$.description') AS description,
         json_extract_string(e, '$.publishedAt') AS publishedat,
         json_extract_string(e, '$.source.id') AS source_id,
         json_extract_string(e, '$.source.name') AS source_name,
         json_extract_string(e, '$.title') AS title,
         json_extract_string(e, '$.url') AS url,
         json_extract_string(e, '$.urlToImage') AS urltoimage
  FROM elements
),
flat_once AS (
  SELECT DISTINCT ON (response_id, pos) * FROM flat
)"""

# An ISO-8601 instant: date, 'T' or space, time, optional fraction, zone.
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _iso_ts(col: str) -> str:
    """DuckDB expression: the UTC instant of an ISO string, null when unreadable."""
    return f"""(CASE WHEN regexp_full_match({col}, '{ISO_PATTERN}')
        AND CAST(substr({col}, 1, 4) AS INTEGER) >= 2000 THEN
        try_strptime(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8) || '.'
          || rpad(coalesce(nullif(regexp_extract({col}, '\\.(\\d+)', 1), ''), ''), 6, '0')
          || CASE WHEN regexp_matches({col}, '[+-]\\d{{2}}:\\d{{2}}$') THEN right({col}, 6)
                  ELSE '+00:00' END,
          '%Y-%m-%d %H:%M:%S.%f%z') END)"""


def _is_obj(body: str) -> str:
    """DuckDB: the text is one valid JSON object (false for null or malformed)."""
    return (f"coalesce(CASE WHEN json_valid({body}) THEN "
            f"CASE WHEN json_type({body}) = 'OBJECT' THEN true ELSE false END END, false)")


def _has_articles(body: str) -> str:
    """DuckDB: the text is a JSON object holding an 'articles' array."""
    return (f"coalesce(CASE WHEN {_is_obj(body)} THEN "
            f"coalesce(json_type({body}, '$.articles') = 'ARRAY', false) END, false)")


ELEMENTS_CTE = _ELEMENTS_TEMPLATE.replace("{has_articles}", _has_articles("r.body"))

# Whitespace for matching keys: ASCII whitespace, U+001C..U+001F and the
# Unicode space and line-break characters.
_WS_RUN = (r"[\x09-\x0D\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

SCAN_PARAMETERS_SQL = "SELECT * FROM search_params"

PREVIEW_PARAMETERS_SQL = "SELECT * FROM search_params ORDER BY request_id LIMIT 20"

DEDUPE_REQUESTS_SQL = """
SELECT min(request_id) AS request_id, count(*) AS copies, q, search_in, sources, domains,
       language, sort_by, from_date, to_date, page, page_size
FROM search_params
GROUP BY q, search_in, sources, domains, language, sort_by, from_date, to_date, page, page_size
"""


def _form(col: str) -> str:
    return (f"replace(replace(replace(url_encode(CAST({col} AS VARCHAR)), '%20', '+'), "
            f"'%2A', '*'), '~', '%7E')")


_PARAMS = ("q", "search_in", "sources", "domains", "language", "sort_by", "from_date",
           "to_date", "page", "page_size")

BUILD_REQUESTS_SQL = f"""
SELECT request_id, query, 'https://api.news.example/v2/everything?' || query AS request_url
FROM (SELECT request_id, concat_ws('&', {', '.join(
    f"CASE WHEN {c} IS NOT NULL THEN '{c}=' || {_form(c)} END" for c in _PARAMS)}) AS query
      FROM search_params)
"""


def _param_ts(col: str) -> str:
    return f"""(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                 THEN try_strptime({col}, '%Y-%m-%d')
                 WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z?')
                 THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') END)"""


VALIDATE_PARAMETERS_SQL = f"""
WITH p AS (
  SELECT request_id, list_filter([
    CASE WHEN coalesce(trim(q), '') = '' AND coalesce(trim(sources), '') = ''
              AND coalesce(trim(domains), '') = '' THEN 'no_query' END,
    CASE WHEN page IS NULL OR page < 1 THEN 'bad_page' END,
    CASE WHEN page_size IS NULL OR page_size < 1 OR page_size > 100 THEN 'bad_page_size' END,
    CASE WHEN (from_date IS NOT NULL AND {_param_ts('from_date')} IS NULL)
           OR (to_date IS NOT NULL AND {_param_ts('to_date')} IS NULL) THEN 'bad_date' END,
    CASE WHEN {_param_ts('from_date')} > {_param_ts('to_date')} THEN 'date_order' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM search_params)
SELECT request_id, list_sort(problems) AS problems FROM p WHERE len(problems) > 0
"""

_ONE_RESPONSE = "SELECT DISTINCT ON (response_id) * FROM api_responses"

DECODE_RESPONSES_SQL = f"""
WITH r AS ({_ONE_RESPONSE}),
d AS (
  SELECT *, {_is_obj('body')} AS parsed
  FROM r)
SELECT response_id, request_id, status, parsed,
  CASE WHEN parsed AND json_type(body, '$.status') = 'VARCHAR'
       THEN json_extract_string(body, '$.status') END AS api_status,
  CASE WHEN parsed AND json_type(body, '$.totalResults') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(body, '$.totalResults') AS BIGINT) END AS total_results,
  CASE WHEN parsed AND json_type(body, '$.articles') = 'ARRAY'
       THEN CAST(json_array_length(body, '$.articles') AS INTEGER) END AS n_articles,
  CASE WHEN body IS NOT NULL AND NOT parsed THEN body END AS corrupt_body
FROM d
"""

FLATTEN_ARTICLES_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT response_id, pos, author, description, publishedat, source_id, source_name, title, url,
       urltoimage
FROM flat
"""

QUARANTINE_BAD_RESPONSES_SQL = f"""
WITH r AS ({_ONE_RESPONSE}),
c AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'transport_error'
         WHEN status <> 200 THEN 'http_error'
         WHEN NOT {_is_obj('body')} THEN 'unparseable'
         WHEN NOT {_has_articles('body')} THEN 'no_articles'
    END AS reason
  FROM r)
SELECT response_id, request_id, status, reason, error, body FROM c WHERE reason IS NOT NULL
"""

REQUEST_STATUS_SUMMARY_SQL = f"""
WITH r AS ({_ONE_RESPONSE})
SELECT status, count(*) AS calls, count(DISTINCT request_id) AS requests,
  sum(CASE WHEN {_has_articles('body')} THEN 1 ELSE 0 END) AS with_articles
FROM r GROUP BY status
"""

VALIDATE_ARTICLES_SQL = f"""
WITH {ELEMENTS_CTE},
v AS (
  SELECT response_id, pos, url, list_filter([
    CASE WHEN coalesce(trim(url), '') = '' THEN 'no_url' END,
    CASE WHEN coalesce(trim(url), '') <> ''
          AND NOT regexp_matches(url, '^(?i:https?)://[^/?#]') THEN 'bad_url' END,
    CASE WHEN coalesce(trim(title), '') = '' THEN 'no_title' END,
    CASE WHEN {_iso_ts('publishedat')} IS NULL THEN 'bad_published_at' END,
    CASE WHEN source_name IS NULL THEN 'no_source' END], lambda x: x IS NOT NULL) AS problems
  FROM flat_once)
SELECT response_id, pos, url, list_sort(problems) AS problems FROM v WHERE len(problems) > 0
"""

PARSE_PUBLISHED_AT_SQL = f"""
SELECT publishedat, {_iso_ts('publishedat')} AS published_ts
FROM (SELECT DISTINCT publishedat FROM article_store WHERE publishedat IS NOT NULL)
"""

_PAGE_LAST = """
SELECT DISTINCT ON (url) * FROM fetched_pages ORDER BY url, fetched_at DESC, fetch_id DESC"""
_PAGE_LAST_OK = """
SELECT DISTINCT ON (url) * FROM fetched_pages WHERE html IS NOT NULL
ORDER BY url, fetched_at DESC, fetch_id DESC"""

FETCH_PAGES_SQL = f"""
WITH {ELEMENTS_CTE},
u AS (SELECT DISTINCT url FROM flat WHERE url IS NOT NULL),
ok AS ({_PAGE_LAST_OK}),
n AS (SELECT url, count(DISTINCT fetch_id) AS attempts FROM fetched_pages GROUP BY url)
SELECT u.url, ok.fetch_id, ok.fetched_at, ok.status, ok.html, coalesce(n.attempts, 0) AS attempts
FROM u LEFT JOIN ok ON ok.url = u.url LEFT JOIN n ON n.url = u.url
"""

CONTENT_ERRORS_SQL = f"""
WITH {ELEMENTS_CTE},
cnt AS (SELECT url, count(*) AS articles FROM flat_once GROUP BY url),
last AS ({_PAGE_LAST}),
anyok AS (SELECT url, bool_or(html IS NOT NULL) AS ok FROM fetched_pages GROUP BY url)
SELECT c.url,
  CASE WHEN c.url IS NULL THEN 'null_url' WHEN a.url IS NULL THEN 'not_fetched'
       ELSE 'fetch_failed' END AS reason,
  CASE WHEN a.url IS NOT NULL THEN l.error END AS last_error,
  CASE WHEN a.url IS NOT NULL THEN l.status END AS last_status,
  c.articles
FROM cnt c LEFT JOIN anyok a ON a.url = c.url LEFT JOIN last l ON l.url = c.url
WHERE c.url IS NULL OR a.url IS NULL OR NOT a.ok
"""

LATEST_PAGE_PER_URL_SQL = f"""
WITH last AS ({_PAGE_LAST}), ok AS ({_PAGE_LAST_OK}),
n AS (SELECT url, count(DISTINCT fetch_id) AS attempts FROM fetched_pages GROUP BY url)
SELECT l.url, l.host, n.attempts, l.fetch_id AS last_fetch_id, l.status AS last_status,
       l.error AS last_error, ok.fetch_id AS last_success_id, ok.fetched_at AS last_success_at
FROM last l JOIN n ON n.url = l.url LEFT JOIN ok ON ok.url = l.url
"""

DEAD_LINKS_SQL = f"""
WITH last AS ({_PAGE_LAST}),
e AS (SELECT url, bool_or(html IS NOT NULL) AS ever_ok FROM fetched_pages GROUP BY url)
SELECT l.url, l.host, l.status, l.fetched_at, e.ever_ok
FROM last l JOIN e ON e.url = l.url WHERE l.status IN (404, 410)
"""

_HOST = "lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*)', 1))"
_UNSAFE = f"""
CASE WHEN NOT regexp_matches(url, '^(?i:https?)://') THEN 'scheme'
     WHEN {_HOST} = '' THEN 'no_host'
     WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) LIKE '%@%'
       THEN 'userinfo'
     WHEN regexp_replace({_HOST}, ':[0-9]*$', '') = 'localhost'
       OR (regexp_full_match(regexp_replace({_HOST}, ':[0-9]*$', ''),
                             '(\\d{{1,3}})\\.(\\d{{1,3}})\\.(\\d{{1,3}})\\.(\\d{{1,3}})')
           AND list_max(list_transform(string_split(regexp_replace({_HOST}, ':[0-9]*$', ''), '.'),
                                       lambda x: CAST(x AS INTEGER))) <= 255
           AND (split_part({_HOST}, '.', 1) IN ('10', '127')
                OR (split_part({_HOST}, '.', 1) = '169' AND split_part({_HOST}, '.', 2) = '254')
                OR (split_part({_HOST}, '.', 1) = '172'
                    AND CAST(split_part({_HOST}, '.', 2) AS INTEGER) BETWEEN 16 AND 31)
                OR (split_part({_HOST}, '.', 1) = '192' AND split_part({_HOST}, '.', 2) = '168')))
       THEN 'private' END"""

UNSAFE_URLS_SQL = f"""
WITH {ELEMENTS_CTE},
u AS (SELECT DISTINCT url FROM flat WHERE url IS NOT NULL)
SELECT url, reason FROM (SELECT url, {_UNSAFE} AS reason FROM u) WHERE reason IS NOT NULL
"""

PENDING_PAGE_FETCHES_SQL = f"""
WITH {ELEMENTS_CTE},
cnt AS (SELECT url, count(*) AS articles FROM flat_once WHERE url IS NOT NULL GROUP BY url),
st AS (SELECT url, bool_or(html IS NOT NULL) AS ok FROM fetched_pages GROUP BY url)
SELECT c.url, {_HOST.replace('url', 'c.url')} AS host, c.articles, st.url IS NOT NULL AS tried
FROM cnt c LEFT JOIN st ON st.url = c.url
WHERE {_UNSAFE.replace('url', 'c.url')} IS NULL AND NOT coalesce(st.ok, false)
"""

FETCH_STATUS_BY_HOST_SQL = """
WITH a AS (SELECT DISTINCT ON (fetch_id) * FROM fetched_pages),
h AS (SELECT host, count(*) AS attempts, sum(CASE WHEN html IS NOT NULL THEN 1 ELSE 0 END) AS ok,
             count(DISTINCT url) AS urls FROM a GROUP BY host),
d AS (SELECT host, count(*) AS dead_urls FROM
        (SELECT host, url FROM a GROUP BY host, url HAVING NOT bool_or(html IS NOT NULL))
      GROUP BY host),
e AS (SELECT host, error, count(*) AS n FROM a WHERE error IS NOT NULL GROUP BY host, error),
t AS (SELECT DISTINCT ON (host) host, error AS top_error FROM e ORDER BY host, n DESC, error)
SELECT h.host, h.attempts, h.ok, h.attempts - h.ok AS failed, h.urls,
       coalesce(d.dead_urls, 0) AS dead_urls, h.ok / h.attempts AS ok_share, t.top_error
FROM h LEFT JOIN d ON d.host = h.host LEFT JOIN t ON t.host = h.host
"""

RESUME_INGESTION_SQL = f"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
s AS (SELECT request_id, count(*) AS attempts,
             bool_or(status = 200 AND {_has_articles('body')}) AS ok,
             arg_max(status, (requested_at, response_id)) AS last_status
      FROM r GROUP BY request_id)
SELECT p.request_id, p.q, p.search_in, p.sources, p.domains, p.language, p.sort_by,
       p.from_date, p.to_date, p.page, p.page_size, coalesce(s.attempts, 0) AS attempts,
       s.last_status
FROM search_params p LEFT JOIN s ON s.request_id = p.request_id
WHERE NOT coalesce(s.ok, false)
"""

DEDUPE_ARTICLES_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT a.url, a.appearances, a.responses, a.first_seen, f.title, f.source_name
FROM (SELECT url, count(*) AS appearances, count(DISTINCT response_id) AS responses,
             min(requested_at) AS first_seen
      FROM flat_once WHERE url IS NOT NULL GROUP BY url) a
JOIN (SELECT DISTINCT ON (url) url, title, source_name FROM flat_once WHERE url IS NOT NULL
      ORDER BY url, requested_at, response_id, pos) f ON f.url = a.url
"""

SOURCE_DAILY_SUMMARY_SQL = f"""
SELECT source_name, CAST({_iso_ts('publishedat')} AS DATE) AS published_date,
       count(*) AS rows, count(DISTINCT url) AS urls,
       sum(CASE WHEN content = 'Error' THEN 1 ELSE 0 END) AS errors,
       avg(CASE WHEN content <> 'Error' THEN length(content) END) AS avg_content_chars
FROM article_store GROUP BY ALL
"""

TOP_AUTHORS_BY_SOURCE_SQL = f"""
WITH a AS (
  SELECT DISTINCT source_name, url,
         lower(regexp_replace(regexp_replace(author, '{_WS_RUN}', ' ', 'g'),
                              '^ | $', '', 'g')) AS author
  FROM article_store WHERE source_name IS NOT NULL AND author IS NOT NULL),
c AS (SELECT source_name, author, count(DISTINCT url) AS articles FROM a
      WHERE author <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_name
                                   ORDER BY articles DESC, author) AS rank FROM c)
SELECT source_name, CAST(rank AS INTEGER) AS rank, author, articles FROM r WHERE rank <= 5
"""

CONTENT_LENGTH_BY_SOURCE_SQL = """
SELECT source_name, count(*) AS rows, sum(CASE WHEN content = '' THEN 1 ELSE 0 END) AS empty,
       CAST(min(length(content)) AS INTEGER) AS min_chars,
       CAST(max(length(content)) AS INTEGER) AS max_chars, avg(length(content)) AS avg_chars,
       CAST(quantile_disc(length(content), 0.5) AS INTEGER) AS median_chars
FROM article_store WHERE content <> 'Error' GROUP BY source_name
"""

_BEST_ROW = """
SELECT DISTINCT ON (url) * FROM article_store WHERE url IS NOT NULL
ORDER BY url, (content = 'Error'), length(content) DESC, author NULLS FIRST,
         publishedat NULLS FIRST, source_id NULLS FIRST, source_name NULLS FIRST,
         title NULLS FIRST, urltoimage NULLS FIRST, description NULLS FIRST, content"""

COMPACT_ARTICLE_STORE_SQL = f"""
SELECT author, publishedat, source_id, source_name, title, url, urltoimage, content, description
FROM ({_BEST_ROW})
"""

EXACT_DUPLICATE_CONTENT_SQL = """
WITH d AS (SELECT DISTINCT content, url FROM article_store
           WHERE url IS NOT NULL AND content <> 'Error' AND length(content) >= 200)
SELECT min(url) AS first_url, CAST(count(*) AS INTEGER) AS n_urls, list_sort(list(url)) AS urls,
       CAST(length(content) AS INTEGER) AS content_chars
FROM d GROUP BY content HAVING count(*) >= 2
"""

TITLE_DUPLICATES_SQL = f"""
WITH {ELEMENTS_CTE},
t AS (SELECT lower(regexp_replace(regexp_replace(title, '{_WS_RUN}', ' ', 'g'),
                                  '^ | $', '', 'g')) AS title_key, url, source_name
      FROM flat WHERE url IS NOT NULL AND title IS NOT NULL)
SELECT title_key, count(DISTINCT url) AS n_urls, list_sort(list(DISTINCT url)) AS urls,
       count(DISTINCT source_name) AS n_sources
FROM t GROUP BY title_key HAVING count(DISTINCT url) >= 2
"""

_LATEST_RESPONSE = """
SELECT DISTINCT ON (request_id) * FROM api_responses
ORDER BY request_id, requested_at DESC, response_id DESC"""

ARTICLES_PER_QUERY_SQL = f"""
WITH lr AS ({_LATEST_RESPONSE}),
req AS (
  SELECT p.request_id, p.q, lr.body,
    {_has_articles('lr.body')} AS answered
  FROM search_params p LEFT JOIN lr ON lr.request_id = p.request_id),
el AS (
  SELECT r.q, json_extract_string(r.body, '$.articles[' || g.i || '].url') AS url
  FROM req r, LATERAL (SELECT unnest(range(CAST(json_array_length(r.body, '$.articles') AS BIGINT))) AS i) g
  WHERE r.answered)
SELECT q, count(*) AS requests, sum(CASE WHEN answered THEN 1 ELSE 0 END) AS answered,
  sum(CASE WHEN answered THEN json_array_length(body, '$.articles') ELSE 0 END) AS elements,
  (SELECT count(DISTINCT url) FROM el WHERE el.q IS NOT DISTINCT FROM req.q) AS urls
FROM req GROUP BY q
"""

QUERY_MATCH_RATE_SQL = f"""
WITH lr AS ({_LATEST_RESPONSE}),
req AS (
  SELECT p.request_id, lower(trim(p.q)) AS phrase, lr.body
  FROM search_params p JOIN lr ON lr.request_id = p.request_id
  WHERE p.q IS NOT NULL AND {_has_articles('lr.body')}),
el AS (
  SELECT r.request_id, r.phrase,
         json_extract_string(r.body, '$.articles[' || g.i || '].title') AS title,
         json_extract_string(r.body, '$.articles[' || g.i || '].description') AS description
  FROM req r, LATERAL (SELECT unnest(range(CAST(json_array_length(r.body, '$.articles') AS BIGINT))) AS i) g)
SELECT request_id, phrase, count(*) AS elements,
  sum(CASE WHEN coalesce(contains(lower(title), phrase), false)
             OR coalesce(contains(lower(description), phrase), false) THEN 1 ELSE 0 END)
    AS matched,
  sum(CASE WHEN coalesce(contains(lower(title), phrase), false)
             OR coalesce(contains(lower(description), phrase), false) THEN 1 ELSE 0 END)
    / count(*) AS match_rate
FROM el GROUP BY request_id, phrase
"""

_CATALOGUE_MATCH = f"""
WITH {ELEMENTS_CTE},
w AS (SELECT url, source_name, {_HOST} AS host FROM flat_once
      WHERE regexp_matches(url, '^(?i:https?)://'))"""

SOURCE_COVERAGE_SQL = f"""
{_CATALOGUE_MATCH}
SELECT s.source_id, s.host, count(DISTINCT w.url) AS urls, count(w.url) AS elements,
       sum(CASE WHEN w.url IS NOT NULL AND w.source_name <> s.name THEN 1 ELSE 0 END)
         AS name_mismatch
FROM news_sources s LEFT JOIN w ON w.host = s.host
GROUP BY s.source_id, s.host
"""

UNKNOWN_SOURCES_SQL = f"""
{_CATALOGUE_MATCH}
SELECT host, count(DISTINCT url) AS urls,
       list_sort(list(DISTINCT source_name) FILTER (WHERE source_name IS NOT NULL)) AS names
FROM w WHERE host NOT IN (SELECT lower(host) FROM news_sources)
GROUP BY host
"""

HEAVY_HITTER_HOSTS_SQL = f"""
{_CATALOGUE_MATCH}
SELECT host, share FROM (
  SELECT host, count(*) / sum(count(*)) OVER () AS share FROM w GROUP BY host)
WHERE share >= 0.05
"""

BLOCK_LABEL_AGREEMENT_SQL = """
SELECT fetch_id, block_text,
  sum(CASE WHEN label = 'content' THEN 1 ELSE 0 END) AS content_votes,
  sum(CASE WHEN label = 'boilerplate' THEN 1 ELSE 0 END) AS boilerplate_votes,
  CASE WHEN sum(CASE WHEN label = 'content' THEN 1 ELSE 0 END)
            > sum(CASE WHEN label = 'boilerplate' THEN 1 ELSE 0 END) THEN 'content'
       WHEN sum(CASE WHEN label = 'content' THEN 1 ELSE 0 END)
            < sum(CASE WHEN label = 'boilerplate' THEN 1 ELSE 0 END) THEN 'boilerplate'
  END AS label,
  sum(CASE WHEN label = 'content' THEN 1 ELSE 0 END) > 0
    AND sum(CASE WHEN label = 'boilerplate' THEN 1 ELSE 0 END) > 0 AS disputed
FROM block_labels GROUP BY fetch_id, block_text
"""

_TITLE_TERMS = f"""
WITH {ELEMENTS_CTE},
first AS (
  SELECT DISTINCT ON (url) url, title, publishedat FROM flat_once WHERE url IS NOT NULL
  ORDER BY url, requested_at, response_id, pos),
t AS (SELECT url, CAST({_iso_ts('publishedat')} AS DATE) AS day, title FROM first),
terms AS (
  SELECT DISTINCT url, day, unnest(regexp_extract_all(lower(title), '\\pL{{3,}}')) AS term
  FROM t WHERE day IS NOT NULL AND title IS NOT NULL),
counts AS (SELECT day, term, count(*) AS titles FROM terms GROUP BY day, term)"""

TOP_TITLE_TERMS_SQL = f"""
{_TITLE_TERMS}
SELECT day, CAST(rank AS INTEGER) AS rank, term, titles FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY titles DESC, term) AS rank FROM counts)
WHERE rank <= 10
"""

TRENDING_TERMS_SQL = f"""
{_TITLE_TERMS}
SELECT c.day, c.term, c.titles AS today, coalesce(sum(b.titles), 0) / 7.0 AS baseline,
       (c.titles + 1) / (coalesce(sum(b.titles), 0) / 7.0 + 1) AS lift
FROM counts c LEFT JOIN counts b
  ON b.term = c.term AND b.day >= c.day - 7 AND b.day < c.day
GROUP BY c.day, c.term, c.titles
HAVING c.titles >= 5 AND c.titles >= 3 * (coalesce(sum(b.titles), 0) / 7.0) + 1
"""

_TRIM_SQL = "regexp_replace(text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

TEXT_TRIM_SQL = f"SELECT doc_id, {_TRIM_SQL} AS text FROM documents"
TEXT_COLLAPSE_WHITESPACE_SQL = (
    "SELECT doc_id, regexp_replace(text, '[\\x09-\\x0D ]+', ' ', 'g') AS text FROM documents")
TEXT_DROP_CONTROLS_SQL = (
    "SELECT doc_id, regexp_replace(text, '[\\x00-\\x1F]', '', 'g') AS text FROM documents")
TEXT_PRINTABLE_ASCII_SQL = (
    "SELECT doc_id, regexp_replace(text, '[^\\x20-\\x7E]', '', 'g') AS text FROM documents")
TEXT_DROP_HEX_ESCAPES_SQL = (
    "SELECT doc_id, regexp_replace(text, '\\\\x[0-9A-Fa-f]{2}', '', 'g') AS text FROM documents")
CLEAN_TEXT_SQL = f"""
SELECT doc_id, regexp_replace(regexp_replace(regexp_replace({_TRIM_SQL},
  '[\\x09-\\x0D ]+', ' ', 'g'),
  '[\\x00-\\x20]*[\\x{{85}}\\x{{2028}}\\x{{2029}}]|[^\\x20-\\x7E]', '', 'g'),
  '\\\\x[0-9A-Fa-f]{{2}}', '', 'g') AS text
FROM documents
"""

STREAM_DEDUPE_FETCHES_SQL = """
SELECT DISTINCT ON (fetch_id) fetch_id, url, host, fetched_at, status, content_type, html, error
FROM fetched_pages
"""

STREAM_FETCH_FAILURES_SQL = """
WITH a AS (SELECT DISTINCT ON (fetch_id) * FROM fetched_pages)
SELECT CAST(fetched_at AS DATE) AS day, host, count(*) AS attempts,
       sum(CASE WHEN html IS NULL THEN 1 ELSE 0 END) AS failures,
       sum(CASE WHEN html IS NULL AND error = 'read timed out' THEN 1 ELSE 0 END) AS timeouts
FROM a GROUP BY ALL
"""

STREAM_ARTICLE_COUNTS_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT date_trunc('hour', requested_at) AS window_start,
       date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       source_name, count(*) AS elements, count(DISTINCT url) AS urls
FROM flat_once GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "scan_parameters": SCAN_PARAMETERS_SQL,
    "preview_parameters": PREVIEW_PARAMETERS_SQL,
    "validate_parameters": VALIDATE_PARAMETERS_SQL,
    "build_requests": BUILD_REQUESTS_SQL,
    "dedupe_requests": DEDUPE_REQUESTS_SQL,
    "decode_responses": DECODE_RESPONSES_SQL,
    "flatten_articles": FLATTEN_ARTICLES_SQL,
    "quarantine_bad_responses": QUARANTINE_BAD_RESPONSES_SQL,
    "request_status_summary": REQUEST_STATUS_SUMMARY_SQL,
    "validate_articles": VALIDATE_ARTICLES_SQL,
    "parse_published_at": PARSE_PUBLISHED_AT_SQL,
    "fetch_pages": FETCH_PAGES_SQL,
    "content_errors": CONTENT_ERRORS_SQL,
    "latest_page_per_url": LATEST_PAGE_PER_URL_SQL,
    "dead_links": DEAD_LINKS_SQL,
    "unsafe_urls": UNSAFE_URLS_SQL,
    "pending_page_fetches": PENDING_PAGE_FETCHES_SQL,
    "fetch_status_by_host": FETCH_STATUS_BY_HOST_SQL,
    "resume_ingestion": RESUME_INGESTION_SQL,
    "dedupe_articles": DEDUPE_ARTICLES_SQL,
    "source_daily_summary": SOURCE_DAILY_SUMMARY_SQL,
    "top_authors_by_source": TOP_AUTHORS_BY_SOURCE_SQL,
    "content_length_by_source": CONTENT_LENGTH_BY_SOURCE_SQL,
    "compact_article_store": COMPACT_ARTICLE_STORE_SQL,
    "exact_duplicate_content": EXACT_DUPLICATE_CONTENT_SQL,
    "title_duplicates": TITLE_DUPLICATES_SQL,
    "articles_per_query": ARTICLES_PER_QUERY_SQL,
    "query_match_rate": QUERY_MATCH_RATE_SQL,
    "source_coverage": SOURCE_COVERAGE_SQL,
    "unknown_sources": UNKNOWN_SOURCES_SQL,
    "heavy_hitter_hosts": HEAVY_HITTER_HOSTS_SQL,
    "block_label_agreement": BLOCK_LABEL_AGREEMENT_SQL,
    "top_title_terms": TOP_TITLE_TERMS_SQL,
    "trending_terms": TRENDING_TERMS_SQL,
    "text_trim": TEXT_TRIM_SQL,
    "text_collapse_whitespace": TEXT_COLLAPSE_WHITESPACE_SQL,
    "text_drop_controls": TEXT_DROP_CONTROLS_SQL,
    "text_printable_ascii": TEXT_PRINTABLE_ASCII_SQL,
    "text_drop_hex_escapes": TEXT_DROP_HEX_ESCAPES_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "stream_dedupe_fetches": STREAM_DEDUPE_FETCHES_SQL,
    "stream_fetch_failures": STREAM_FETCH_FAILURES_SQL,
    "stream_article_counts": STREAM_ARTICLE_COUNTS_SQL,
}
