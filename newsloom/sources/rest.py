"""Distributed REST fan-out: send many requests in parallel from executors.

A transport is a picklable callable from a pandas batch of request rows to
a batch with ``status``, ``body`` and ``error``. ``HttpTransport`` sends real
GET requests; ``ReplayTransport`` answers from recorded columns already on
the rows, so the same stage runs offline over stored responses. The fan-out
is a ``mapInPandas`` over the requests, spread over ``n`` tasks if asked for; each
task sends its batch with a bounded thread pool, and a failing request gives
a row with its error instead of failing the job.

Sending is a side effect in a lazy plan: write the result to a table before
reading it twice, and expect at-least-once delivery when tasks are retried.
"""

from __future__ import annotations

import concurrent.futures
import http.client
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from newsloom.functions.encoding import decode_page
from newsloom.functions.urls import unsafe_reason

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_FIELDS = (StructField("status", IntegerType()), StructField("body", StringType()),
                 StructField("error", StringType()))


# A task holds the replies to this many requests before it passes them on.
AT_A_TIME = 512


class ReplayTransport:
    """Answers each request with the recorded reply carried on its row."""

    def __init__(self, status: str = "recorded_status", body: str = "recorded_body",
                 error: str = "recorded_error", missing: str = "no recorded reply"):
        self.cols = (status, body, error)
        self.missing = missing

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        status, body, error = (batch[c] for c in self.cols)
        nothing = status.isna() & body.isna() & error.isna()
        return pd.DataFrame({"status": status, "body": body,
                             "error": error.where(~nothing, self.missing)})


_PRIVATE_HOST = re.compile(
    r"^(localhost|10\.\d+\.\d+\.\d+|127\.\d+\.\d+\.\d+|169\.254\.\d+\.\d+|"
    r"172\.(1[6-9]|2\d|3[01])\.\d+\.\d+|192\.168\.\d+\.\d+)(:\d+)?$", re.I)


def safe_target(url: str) -> bool:
    """The same fetch-safety rule as ``unsafe_reason``, for redirect targets."""
    parts = urllib.parse.urlsplit(url)
    return (parts.scheme.lower() in ("http", "https") and bool(parts.hostname)
            and "@" not in parts.netloc and not _PRIVATE_HOST.match(parts.netloc))


class _Redirects(urllib.request.HTTPRedirectHandler):
    def __init__(self, limit: int):
        self.max_redirections = limit

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if not safe_target(newurl):
            raise urllib.error.URLError(f"unsafe redirect to {newurl}")
        return super().redirect_request(req, fp, code, msg, headers, newurl)


def _with_read_timeout(connection: type, seconds: float) -> type:
    """The connection class, waiting up to ``seconds`` for data once it is connected."""
    class Connection(connection):
        def connect(self):
            super().connect()
            self.sock.settimeout(seconds)

    return Connection


class _Http(urllib.request.HTTPHandler):
    def __init__(self, read_timeout: float):
        super().__init__()
        self.connection = _with_read_timeout(http.client.HTTPConnection, read_timeout)

    def http_open(self, req):
        return self.do_open(self.connection, req)


class _Https(urllib.request.HTTPSHandler):
    def __init__(self, read_timeout: float):
        super().__init__()
        self.connection = _with_read_timeout(http.client.HTTPSConnection, read_timeout)

    def https_open(self, req):
        return self.do_open(self.connection, req)


class HttpTransport:
    """GET each URL with timeouts and a small thread pool per task; bodies are kept whole.

    Redirects are capped and must stay on safe targets. Credentials belong to
    the transport (``headers``), never to a table.
    """

    def __init__(self, url_col: str = "request_url", connect_timeout: float = 20.0,
                 read_timeout: float = 100.0, threads: int = 8,
                 headers: dict[str, str] | None = None, max_redirects: int = 5):
        self.url_col = url_col
        self.connect_timeout = connect_timeout
        self.read_timeout = read_timeout
        self.threads = threads
        self.headers = dict(headers or {})
        self.max_redirects = max_redirects

    def _one(self, url):
        if url is None:
            return None, None, "no url"
        try:
            req = urllib.request.Request(url, headers=self.headers)
            opener = urllib.request.build_opener(
                _Redirects(self.max_redirects), _Http(self.read_timeout), _Https(self.read_timeout))
            with opener.open(req, timeout=self.connect_timeout) as resp:
                return resp.status, decode_page(resp.read(), resp.headers["Content-Type"])[1], None
        except urllib.error.HTTPError as exc:
            return exc.code, decode_page(exc.read(), exc.headers["Content-Type"])[1], None
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        with concurrent.futures.ThreadPoolExecutor(self.threads) as pool:
            results = list(pool.map(self._one, batch[self.url_col]))
        return pd.DataFrame(results, columns=["status", "body", "error"])


class Paced:
    """Calls each host through ``transport`` one request at a time, ``gap`` seconds after the last answer.

    It must get all requests to a host, in one task. A task's first call to a host waits as well, as
    an earlier attempt of the task, or the run before, may have called just now. Hosts
    don't wait for each other, as long as a batch names no more of them than there are ``threads``.
    """

    def __init__(self, transport: Callable[[pd.DataFrame], pd.DataFrame], host_col: str, gap: float,
                 threads: int = 64):
        self.transport, self.host_col = transport, host_col
        self.gap, self.threads = gap, threads
        self.free: dict[str, float] = {}

    def _in_turn(self, queue: pd.DataFrame) -> pd.DataFrame:
        host, answers = queue[self.host_col].iloc[0], []
        for i in range(len(queue)):
            free = self.free.get(host, time.monotonic() + self.gap)
            time.sleep(max(0.0, free - time.monotonic()))
            answers.append(self.transport(queue.iloc[[i]].reset_index(drop=True)))
            self.free[host] = time.monotonic() + self.gap
        return pd.concat(answers).set_index(queue.index)

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        queues = [queue for _, queue in batch.groupby(self.host_col, sort=False)]
        with concurrent.futures.ThreadPoolExecutor(self.threads) as pool:
            return pd.concat(pool.map(self._in_turn, queues)).sort_index()


def paced_fanout(requests: DataFrame, transport: Callable[[pd.DataFrame], pd.DataFrame], gap: float,
                 partitions: int, url_col: str = "request_url") -> DataFrame:
    """``rest_fanout`` with at least ``gap`` seconds between any two calls to one host.

    ``requests`` has ``host`` and ``start_second`` as ``schedule_fetches`` gives them. All
    requests to a host are sent by one task, which costs no time, as they have to wait for each
    other anyway. Speculative copies of tasks would call hosts a second time, so they must be
    switched off.
    """
    if requests.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        raise ValueError("set spark.speculation to false: copies of a task don't keep the gap")
    queues = requests.repartition(partitions, "host").sortWithinPartitions("start_second", "host")
    return rest_fanout(queues, Paced(transport, "host", gap), url_col=url_col)


def rest_fanout(requests: DataFrame, transport: Callable[[pd.DataFrame], pd.DataFrame],
                partitions: int | None = None, url_col: str = "request_url",
                drop: tuple[str, ...] = ()) -> DataFrame:
    """Send every request row through ``transport``, by default in the tasks that hold them.

    ``partitions`` spreads the requests over that many tasks, which bounds how
    many are under way at a time.

    Adds ``status``, ``body`` and ``error`` to each row; ``drop`` removes
    helper columns (such as recorded replies) from the output. Unsafe URLs
    (non-web schemes, credentials, private hosts) are answered locally with
    an error and never sent.
    """
    staged = requests.withColumn("_unsafe", unsafe_reason(url_col))
    keep = [f for f in staged.schema.fields if f.name not in drop and f.name != "_unsafe"]
    schema = StructType(keep + list(RESULT_FIELDS))
    names = [f.name for f in keep]

    def few(batches):
        for pdf in batches:
            for start in range(0, len(pdf), AT_A_TIME):
                yield pdf.iloc[start:start + AT_A_TIME].reset_index(drop=True)

    def run(batches):
        for pdf in few(batches):
            safe = pdf["_unsafe"].isna()
            result = pd.DataFrame({"status": pd.Series([None] * len(pdf), dtype="Int32"),
                                   "body": pd.Series([None] * len(pdf), dtype=object),
                                   "error": ("unsafe url: " + pdf["_unsafe"].astype(str))
                                   .where(~safe, None)})
            if safe.any():
                sent = transport(pdf[safe].reset_index(drop=True))
                idx = safe[safe].index
                result.loc[idx, "status"] = pd.array(sent["status"], dtype="Int32")
                result.loc[idx, "body"] = sent["body"].to_numpy()
                result.loc[idx, "error"] = sent["error"].to_numpy()
            yield pd.concat([pdf[names].reset_index(drop=True), result.reset_index(drop=True)],
                            axis=1)

    if partitions is not None:
        staged = staged.repartition(partitions)
    return staged.mapInPandas(run, schema)


def retry_until_success(pending: DataFrame, send: Callable[[DataFrame], DataFrame],
                        is_ok: Callable[[DataFrame], F.Column], key: str,
                        max_attempts: int = 5, backoff_seconds: float = 1.0) -> DataFrame:
    """Re-send failures with exponential backoff until success or budget.

    ``send`` gets the pending rows with an ``attempt`` column (1-based) and
    returns them with results; ``is_ok`` tells success from the results.
    Every round is checkpointed, so each attempt is sent once and lineage
    stays short. Returns one row per key: its attempts, final result and
    whether it succeeded.
    """
    rounds = []
    todo = pending.withColumn("attempt", F.lit(1))
    for attempt in range(1, max_attempts + 1):
        if attempt > 1 and backoff_seconds > 0:
            time.sleep(backoff_seconds * 2 ** (attempt - 2))
        sent = send(todo)
        sent = sent.withColumn("succeeded", F.coalesce(is_ok(sent), F.lit(False)))
        sent = sent.checkpoint(eager=True)
        rounds.append(sent)
        todo = (sent.where(~F.col("succeeded")).select(*pending.columns)
                .withColumn("attempt", F.lit(attempt + 1)))
        if todo.isEmpty():
            break
    history = rounds[0]
    for more in rounds[1:]:
        history = history.unionByName(more)
    last = F.struct(*[F.col(c) for c in history.columns if c != key])
    return (history.groupBy(key).agg(F.max_by(last, F.col("attempt")).alias("r"))
            .select(key, "r.*").withColumnRenamed("attempt", "attempts"))
