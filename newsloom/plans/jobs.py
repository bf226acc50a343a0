"""Named jobs over a folder of tables: each takes (spark, tables_dir).

The folder holds one Parquet table per name (``search_params``,
``api_responses``, ``fetched_pages``, ``news_sources``, ``block_labels``,
``article_store``). Every job reads what it needs from there and returns a
DataFrame. Jobs that write (appends, snapshots, stream sinks, models) write
under the session's shared checkpoint folder, into a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions import text as T
from newsloom.operators import analytics as A
from newsloom.operators import duplicates as D
from newsloom.operators import extract as X
from newsloom.operators import labels as L
from newsloom.operators import pages as P
from newsloom.operators import responses as R
from newsloom.operators import store as S
from newsloom.operators import topics as W
from newsloom.operators import visits as N
from newsloom.operators.search import search_articles as search
from newsloom.plans import ingest as I
from newsloom.plans import live as V
from newsloom.session import checkpoint_dir, staging_path
from newsloom.sources import requests as Q
from newsloom.sources import rest
from newsloom.sources import tables as TB
from newsloom.streaming import jobs as ST


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return TB.read_named(spark, tables_dir, name)


def _params(spark, d):
    return _t(spark, d, "search_params")


def _responses(spark, d):
    return _t(spark, d, "api_responses")


def _pages(spark, d):
    return _t(spark, d, "fetched_pages")


def _store(spark, d):
    return _t(spark, d, "article_store")


def _flat(spark, d):
    return R.flatten_articles(_responses(spark, d))


def _quarantined(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a quarantine table of this run and read back."""
    path = staging_path(rows.sparkSession, f"quarantine_{name}")
    TB.write_snapshot(rows, path)
    return rows.sparkSession.read.parquet(path)


# --- parameters and requests -------------------------------------------------

def scan_parameters(spark, d):
    """The parameter table as stored: every row and column."""
    return TB.read_table(spark, TB.table_path(d, "search_params"))


def preview_parameters(spark, d):
    """The first 20 parameter rows by request_id."""
    return TB.preview(_params(spark, d), "request_id", 20)


def validate_parameters(spark, d):
    """Quarantine the parameter rows that the API would refuse, with sorted problem codes."""
    return _quarantined(Q.validate_parameters(_params(spark, d)), "parameters")


def build_requests(spark, d):
    """One form-encoded API request URL per parameter row."""
    return Q.build_requests(_params(spark, d))


def dedupe_requests(spark, d):
    """Parameter rows that would send identical requests, collapsed to one (saves quota)."""
    return Q.dedupe_requests(_params(spark, d))


RECORDED = ("recorded_status", "recorded_body", "recorded_error")


def rest_fanout(spark, d):
    """Send every request in parallel; offline, each reply is the request's
    first recorded response (replayed through the same fan-out stage)."""
    responses = _responses(spark, d)
    first = (responses.groupBy("request_id")
             .agg(F.min_by("response_id", F.struct("requested_at", "response_id"))
                  .alias("response_id")))
    replies = R.distinct_responses(
        responses.join(first, ["request_id", "response_id"], "left_semi")
        .select("response_id", "request_id", F.col("status").alias("recorded_status"),
                F.col("body").alias("recorded_body"), F.col("error").alias("recorded_error")))
    staged = Q.build_requests(_params(spark, d)).join(replies.drop("response_id"), "request_id",
                                                      "left")
    return rest.rest_fanout(staged, rest.ReplayTransport(), drop=RECORDED)


def _replayed(rows: DataFrame, key: str, row_id: str, time: str, ok):
    """A sender that answers the n-th attempt of a key with its n-th recorded row.

    Of the recorded payloads only ``ok``, whether they are of use, is replayed:
    an empty body stands for one that is.
    """
    order = Window.partitionBy(key).orderBy(time, row_id)
    recorded = (rows.select(key, row_id, time, F.col("status").alias("recorded_status"),
                            F.when(ok, F.lit("")).alias("recorded_body"),
                            F.col("error").alias("recorded_error"))
                .dropDuplicates([row_id]).withColumn("attempt", F.row_number().over(order))
                .drop(row_id, time))

    def send(todo: DataFrame) -> DataFrame:
        url = "url" if key == "url" else "request_url"
        return rest.rest_fanout(todo.join(recorded, [key, "attempt"], "left"),
                                rest.ReplayTransport(), url_col=url, drop=RECORDED)

    return send


def retry_until_success(spark, d):
    """Retry failed API calls and page downloads until success or 5 attempts.

    Offline, attempt n of a request (or URL) is answered by its n-th
    recorded response (or download), so the rounds replay the history.
    """
    checkpoint_dir(spark)
    pages = _pages(spark, d)
    usable = (F.col("status") == 200) & R.has_articles_array("body")
    sent = {
        "api": (Q.build_requests(_params(spark, d)).select("request_id", "request_url"),
                "request_id", _replayed(_responses(spark, d), "request_id", "response_id",
                                        "requested_at", usable)),
        "page": (pages.select("url").distinct(), "url",
                 _replayed(pages, "url", "fetch_id", "fetched_at", F.col("html").isNotNull())),
    }
    api, page = [
        rest.retry_until_success(todo, send, lambda df: F.col("body").isNotNull(), key=key,
                                 max_attempts=5, backoff_seconds=0)
        .select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("item"), "attempts",
                "status", "error", "succeeded")
        for kind, (todo, key, send) in sent.items()]
    return api.unionByName(page)


# --- responses -----------------------------------------------------------------

def decode_responses(spark, d):
    """Per distinct response: did the body parse, its status, total and article count."""
    return R.decode_responses(_responses(spark, d))


def infer_response_schema(spark, d):
    """Every JSON path in the parseable bodies, its kinds and how many bodies hold it."""
    checkpoint_dir(spark)
    return R.infer_response_schema(_responses(spark, d))


def select_articles(spark, d):
    """Each response projected to its typed article array."""
    return R.select_articles(_responses(spark, d))


def explode_articles(spark, d):
    """One row per article element, with its position in the array."""
    return R.explode_articles(_responses(spark, d))


def flatten_articles(spark, d):
    """Article fields lifted into flat lower-case columns."""
    return _flat(spark, d)


def quarantine_bad_responses(spark, d):
    """Quarantine responses without a usable article list, with the first failing reason."""
    return _quarantined(R.quarantine_bad_responses(_responses(spark, d)), "responses")


def request_status_summary(spark, d):
    """API calls and requests per HTTP status, to watch rate limits."""
    return R.request_status_summary(_responses(spark, d))


def validate_articles(spark, d):
    """Quarantine article elements that cannot be stored or fetched as they are, with reasons."""
    return _quarantined(R.validate_articles(_responses(spark, d)), "articles")


def enrich_articles(spark, d):
    """Flat articles plus cleaned page main text and description, in output order."""
    return I.enrich_articles(_flat(spark, d), _pages(spark, d))


# --- text cleaning over documents ----------------------------------------------

def _docs(spark, d, fn):
    return _t(spark, d, "documents").select("doc_id", fn(F.col("text")).alias("text"))


def text_trim(spark, d):
    """Documents with characters up to U+0020 stripped from both ends."""
    return _docs(spark, d, T.text_trim)


def text_collapse_whitespace(spark, d):
    """Documents with each ASCII whitespace run made one space."""
    return _docs(spark, d, T.text_collapse_whitespace)


def text_drop_controls(spark, d):
    """Documents without characters below U+0020."""
    return _docs(spark, d, T.text_drop_controls)


def text_strip_edges(spark, d):
    """Documents without whitespace before line ends or at the start."""
    return _docs(spark, d, T.text_strip_edges)


def text_printable_ascii(spark, d):
    """Documents reduced to printable ASCII."""
    return _docs(spark, d, T.text_printable_ascii)


def text_drop_hex_escapes(spark, d):
    """Documents without literal byte escapes such as \\xe2."""
    return _docs(spark, d, T.text_drop_hex_escapes)


def clean_text(spark, d):
    """Documents cleaned by the full four-pass cleaning."""
    return _docs(spark, d, T.clean_text)


# --- pages and extraction --------------------------------------------------------

def fetch_pages(spark, d):
    """Each distinct article URL resolved to its stored download, staged once."""
    out = staging_path(spark, "fetch_pages")
    P.fetch_pages(_flat(spark, d), _pages(spark, d)).write.parquet(out)
    return spark.read.parquet(out)


def url_to_content(spark, d):
    """Each distinct article URL with its cleaned main text, or 'Error'."""
    return P.url_to_content(_flat(spark, d), _pages(spark, d))


def content_errors(spark, d):
    """Why article URLs have content 'Error', with the last fetch failure."""
    return P.content_errors(_flat(spark, d), _pages(spark, d))


def latest_page_per_url(spark, d):
    """Last attempt and last success of every downloaded URL."""
    return P.latest_page_per_url(_pages(spark, d))


def dead_links(spark, d):
    """URLs whose latest download says the page is gone (404 or 410)."""
    return P.dead_links(_pages(spark, d))


def pending_page_fetches(spark, d):
    """The fetch queue: safe article URLs without a successful download."""
    return P.pending_page_fetches(_flat(spark, d), _pages(spark, d))


def unsafe_urls(spark, d):
    """Article URLs that must never be fetched, with the reason."""
    return P.unsafe_urls(_flat(spark, d))


def page_changes(spark, d):
    """URLs whose main text changed between first and latest successful download."""
    return P.page_changes(_pages(spark, d))


def fetch_status_by_host(spark, d):
    """Download successes, failures and the top error per host."""
    return P.fetch_status_by_host(_pages(spark, d))


def page_blocks(spark, d):
    """Ordered visible text blocks and the title of every downloaded page."""
    return X.page_blocks(_pages(spark, d))


def block_features(spark, d):
    """Words, linked words and link density of every block."""
    return X.block_features(_pages(spark, d))


def classify_blocks(spark, d):
    """Content or boilerplate label of every block."""
    return X.classify_blocks(_pages(spark, d))


def select_article_blocks(spark, d):
    """Blocks of each page's main content run, cut before comments."""
    return X.select_article_blocks(_pages(spark, d))


def sentence_blocks(spark, d):
    """Selected blocks that hold a full clause."""
    return X.sentence_blocks(_pages(spark, d))


def extract_main_text(spark, d):
    """Uncleaned main text of every page, blocks joined by line feeds."""
    return X.extract_main_text(_pages(spark, d))


def extraction_health_by_host(spark, d):
    """Share of empty extractions and mean extracted words per host."""
    return X.extraction_health_by_host(_pages(spark, d))


def fetch_latency_by_host(spark, d):
    """Seconds from an article's first sighting to its first download, per host."""
    return P.fetch_latency_by_host(A.distinct_elements(_responses(spark, d),
                                                       keep=("requested_at",)),
                                   _pages(spark, d))


def host_template_blocks(spark, d):
    """Block texts repeated across a host's pages: its site template."""
    return X.host_template_blocks(_pages(spark, d))


# --- labels and the learned classifier -------------------------------------------

def block_label_agreement(spark, d):
    """Majority label and annotator disagreement per labelled block."""
    return L.block_label_agreement(_t(spark, d, "block_labels"))


def extraction_quality(spark, d):
    """Word-level precision and recall of the extraction per labelled page."""
    return L.extraction_quality(_pages(spark, d), _t(spark, d, "block_labels"))


def train_block_classifier(spark, d):
    """Held-out predictions; the model is saved for predict_content_blocks."""
    path = staging_path(spark, "block_model")
    return L.train_block_classifier(_pages(spark, d), _t(spark, d, "block_labels"), path)


def predict_content_blocks(spark, d):
    """Train on the labels, save the model, reload it and score every block."""
    path = staging_path(spark, "block_model")
    L.train_block_classifier(_pages(spark, d), _t(spark, d, "block_labels"), path)
    return L.predict_content_blocks(_pages(spark, d), L.load_block_classifier(path))


def tag_article_topics(spark, d):
    """The search topic of every stored article, by a model learned from the responses."""
    model = W.learn_topics(_store(spark, d), _responses(spark, d), staging_path(spark, "topics"))
    return W.tag_topics(_store(spark, d), model)


# --- the whole job and the output table ------------------------------------------

def ingest_articles(spark, d):
    """The whole job, appended to a fresh output table; returns the written rows."""
    out = staging_path(spark, "articles")
    I.ingest_articles(_params(spark, d), _responses(spark, d), _pages(spark, d), out)
    return spark.read.parquet(out)


def ingest_articles_upsert(spark, d):
    """The whole job upserted by url into a new snapshot of the stored table."""
    rows = I.ingest_articles(_params(spark, d), _responses(spark, d), _pages(spark, d))
    out = staging_path(spark, "article_store_snapshot")
    I.upsert_articles(_store(spark, d), rows.where(F.col("url").isNotNull()), out)
    return spark.read.parquet(out)


def upsert_articles(spark, d):
    """Enriched articles upserted by url into a new snapshot of the stored table."""
    rows = I.enrich_articles(_flat(spark, d), _pages(spark, d))
    out = staging_path(spark, "article_store_snapshot")
    I.upsert_articles(_store(spark, d), rows.where(F.col("url").isNotNull()), out)
    return spark.read.parquet(out)


def compact_article_store(spark, d):
    """The stored table rewritten with one best row per url (new snapshot)."""
    out = staging_path(spark, "article_store_compacted")
    I.compact_article_store(_store(spark, d), out)
    return spark.read.parquet(out)


def repair_error_content(spark, d):
    """Stored 'Error' rows that a successful download can now fill."""
    out = staging_path(spark, "article_store_repaired")
    fixes = I.repair_error_content(_store(spark, d), _pages(spark, d), out)
    return fixes


def stale_articles(spark, d):
    """Stored texts that the latest download of their URL would change."""
    return I.stale_articles(_store(spark, d), _pages(spark, d))


def export_articles_partitioned(spark, d):
    """Write the stored table partitioned by UTC publication date; read it back."""
    out = staging_path(spark, "articles_by_date")
    rows = I.with_published_date(_store(spark, d))
    TB.export_partitioned(rows, out, "published_date")
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def supervised_ingestion(spark, d):
    """A whole run over recorded answers, and what became of every request.

    The n-th call of a request is answered by its n-th recorded response, and a request is
    sent until one is usable. Articles are appended to a new table.
    """
    responses = _responses(spark, d)
    usable = (F.col("status") == 200) & R.has_articles_array("body")
    return V.supervise(_params(spark, d), V.recorded_calls(responses), lambda _: _pages(spark, d),
                       staging_path(spark, "supervised_run"), F.coalesce(usable, F.lit(False)),
                       staging_path(spark, "articles"))


def resume_ingestion(spark, d):
    """Requests still lacking a usable response, to resend after a stop."""
    return I.resume_ingestion(_params(spark, d), _responses(spark, d))


def incremental_ingest(spark, d):
    """Responses after the recorded checkpoint (default 2026-03-01 UTC)."""
    out = staging_path(spark, "articles_incremental")
    state = staging_path(spark, "ingest_checkpoint")
    return I.incremental_ingest(spark, _responses(spark, d), _pages(spark, d), out,
                                state).drop("batch")


def dedupe_articles(spark, d):
    """One row per article URL with its first sighting and counts."""
    return A.dedupe_articles(_responses(spark, d)).drop("publishedat")


def parse_published_at(spark, d):
    """Each stored publication time string with its UTC instant."""
    return S.parse_published_at(_store(spark, d))


# --- reports ------------------------------------------------------------------------

def source_daily_summary(spark, d):
    """Rows, URLs, errors and mean text length per source and UTC day."""
    return S.source_daily_summary(_store(spark, d))


def top_authors_by_source(spark, d):
    """The five most prolific bylines of each source."""
    return S.top_authors_by_source(_store(spark, d))


def content_length_by_source(spark, d):
    """Exact main-text length summary per source."""
    return S.content_length_by_source(_store(spark, d))


def approx_content_length_quantiles(spark, d):
    """Approximate main-text length percentiles per source."""
    return S.approx_content_length_quantiles(_store(spark, d))


def approx_distinct_urls_by_source(spark, d):
    """Approximate distinct URLs per source and day (HLL sketches)."""
    return S.approx_distinct_urls_by_source(_store(spark, d))


def sample_articles_for_review(spark, d):
    """A seeded stratified sample of one URL in a hundred per source."""
    return S.sample_articles_for_review(_store(spark, d), seed=0)


def exact_duplicate_content(spark, d):
    """Texts of 200+ characters held by two or more distinct URLs."""
    return D.exact_duplicate_content(_store(spark, d))


def near_duplicate_articles(spark, d):
    """URL pairs whose texts share most 5-word shingles (MinHash LSH)."""
    checkpoint_dir(spark)
    return D.near_duplicate_articles(_store(spark, d))


def duplicate_clusters(spark, d):
    """Connected components of URLs linked by spelling or identical text."""
    checkpoint_dir(spark)
    return D.duplicate_clusters(_store(spark, d))


def articles_per_query(spark, d):
    """Requests, answers, elements and distinct URLs per search phrase."""
    return A.articles_per_query(_params(spark, d), _responses(spark, d))


def query_match_rate(spark, d):
    """Share of each request's articles that mention its phrase."""
    return A.query_match_rate(_params(spark, d), _responses(spark, d))


def top_title_terms(spark, d):
    """The ten most used title terms per publication day."""
    return A.top_title_terms(_responses(spark, d))


def trending_terms(spark, d):
    """Title terms whose daily use jumps against the previous week."""
    return A.trending_terms(_responses(spark, d))


def heavy_hitter_hosts(spark, d):
    """Hosts holding at least 5% of returned article elements."""
    return A.heavy_hitter_hosts(_responses(spark, d))


def source_coverage(spark, d):
    """Distinct articles and elements per catalogued publisher."""
    return A.source_coverage(_t(spark, d, "news_sources"), _responses(spark, d))


def unknown_sources(spark, d):
    """Hosts that send articles but are missing from the catalogue."""
    return A.unknown_sources(_t(spark, d, "news_sources"), _responses(spark, d))


def title_duplicates(spark, d):
    """Headlines carried by two or more distinct article URLs."""
    return A.title_duplicates(_responses(spark, d))


def host_fetch_budget(spark, d):
    """Downloads attempted against articles first seen, per host and UTC day."""
    elements = R.flatten_articles(_responses(spark, d), keep=("requested_at",))
    return P.host_fetch_budget(elements, _pages(spark, d))


def schedule_page_fetches(spark, d):
    """A start time for every URL of the fetch queue that keeps the gap between calls to a host."""
    checkpoint_dir(spark)
    flat = (R.flatten_articles(_responses(spark, d), keep=("requested_at",))
            .select("response_id", "pos", "url", "requested_at").checkpoint())
    seen = flat.groupBy("url").agg(F.min("requested_at").alias("first_seen"))
    return N.schedule_fetches(P.pending_page_fetches(flat, _pages(spark, d)).join(seen, "url"))


def plan_page_visits(spark, d):
    """How often each downloaded page changes, and when to download it next."""
    pages = _pages(spark, d)
    downloads, revisions = _revisions(pages)
    return N.plan_visits(pages, downloads, revisions)


def article_revisions(spark, d):
    """Every change of an article's text between two downloads, by paragraph."""
    return _revisions(_pages(spark, d))[1]


def _revisions(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Downloads that follow another one of their URL, and those with a changed text."""
    checkpoint_dir(pages.sparkSession)
    downloads = P.successive_downloads(pages).checkpoint()
    wanted = downloads.select(F.explode(F.array("fetch_id", "previous_fetch_id"))
                              .alias("fetch_id"))
    texts = X.extract_main_text(P.only_fetches(pages, wanted)).checkpoint()
    return downloads, P.article_revisions(downloads, texts)


def overlapping_searches(spark, d):
    """Search phrases that return the same articles."""
    return A.overlapping_searches(_responses(spark, d))


def next_result_pages(spark, d):
    """Requests for the result pages that no call has read yet."""
    return A.next_result_pages(_params(spark, d), _responses(spark, d))


def next_search_params(spark, d):
    """The next run's parameter table, written so that an ingestion run can read it."""
    out = staging_path(spark, "search_params")
    TB.write_snapshot(A.next_search_params(_params(spark, d), _responses(spark, d)), out)
    return spark.read.parquet(out)


def reconcile_article_store(spark, d):
    """Differences between the stored table and the API responses, per URL."""
    return S.reconcile_article_store(_store(spark, d), _responses(spark, d))


def remove_withdrawn_articles(spark, d):
    """The stored table without withdrawn articles (new snapshot)."""
    out = staging_path(spark, "article_store_after_takedown")
    TB.write_snapshot(S.without_withdrawn(_store(spark, d), _pages(spark, d)), out)
    return spark.read.parquet(out)


def search_articles(spark, d):
    """The ten best stored articles for every saved search phrase."""
    return search(_params(spark, d), _store(spark, d))


# --- streaming ------------------------------------------------------------------------

def _stream(spark, d, name):
    path = TB.table_path(d, name)
    return ST.read_stream(spark, path + "*", _t(spark, d, name).schema)


def stream_ingest_articles(spark, d):
    """Continuous ingestion of the response stream into one row per URL."""
    return ST.stream_ingest_articles(spark, _stream(spark, d, "api_responses"),
                                     lambda: _pages(spark, d),
                                     staging_path(spark, "stream_articles"),
                                     staging_path(spark, "stream_articles_ck"))


def stream_topic_alerts(spark, d):
    """Followed search phrases that the articles of the response stream mention."""
    return ST.stream_topic_alerts(spark, _stream(spark, d, "api_responses"), _params(spark, d),
                                  staging_path(spark, "stream_alerts"),
                                  staging_path(spark, "stream_alerts_ck"))


def stream_article_counts(spark, d):
    """Hourly elements and URLs per source from the response stream."""
    return ST.stream_article_counts(spark, _stream(spark, d, "api_responses"),
                                    staging_path(spark, "stream_counts"),
                                    staging_path(spark, "stream_counts_ck"))


def stream_fetch_failures(spark, d):
    """Daily attempts, failures and timeouts per host from the fetch stream."""
    return ST.stream_fetch_failures(spark, _stream(spark, d, "fetched_pages"),
                                    staging_path(spark, "stream_failures"),
                                    staging_path(spark, "stream_failures_ck"))


def stream_dedupe_fetches(spark, d):
    """The fetch stream with re-delivered records dropped, as a page store."""
    return ST.stream_dedupe_fetches(spark, _stream(spark, d, "fetched_pages"),
                                    staging_path(spark, "page_store"),
                                    staging_path(spark, "page_store_ck"))
