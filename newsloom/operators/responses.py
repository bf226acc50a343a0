"""API responses: decoding, projecting, unnesting and flattening articles.

A response row carries the raw JSON body of one API call. These operators
parse it with Spark's JSON functions, keep the typed article array, unnest it
into one row per article and lift the nested fields into flat columns.
Everything is a narrow projection except where exact repeats are removed.
Those operators first reduce each row to the few small columns they report
and only then drop repeats by ``response_id``, so raw bodies stay out of the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.arrays import elements_with_position
from newsloom.functions.times import parse_iso_utc

# Nested article field and its flat output column (lower-case, '_' joins levels).
FLAT_FIELDS = (("author", "author"), ("description", "description"),
               ("publishedAt", "publishedat"), ("source.id", "source_id"),
               ("source.name", "source_name"), ("title", "title"), ("url", "url"),
               ("urlToImage", "urltoimage"))

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _accept_repeated_names() -> None:
    """Let the session read JSON objects that repeat a field name; the last value counts.

    By default Spark refuses such an object as a variant, and one of them would cost
    all articles of its response.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _closed(body: Column | str) -> Column:
    """The body as first element of a JSON array whose second element marks its end.

    Spark's parsers ignore what follows the first value of a text. In this
    array the end mark is only reached when the body is one whole value.
    """
    return F.concat(F.lit("["), _col(body), F.lit(',{"complete":true}]'))


def body_object(body: Column | str, fields: str) -> Column:
    """Top-level ``fields`` of a body that is one complete JSON object, else null.

    Field names match case-sensitively, unknown fields are ignored, missing
    fields and fields of another type are null, and of a repeated name the
    last value counts.
    """
    _accept_repeated_names()
    parsed = F.from_json(_closed(body), f"array<struct<{fields},complete:boolean>>",
                         {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & F.get(p, 1)["complete"])
    return F.get(F.get(whole, 0), 0)


def parse_body(body: Column | str) -> Column:
    """The body as a VARIANT when it is one complete JSON value, else null."""
    _accept_repeated_names()
    v = F.try_parse_json(_closed(body))
    return F.when(F.try_variant_get(v, "$[1].complete", "boolean"),
                  F.try_variant_get(v, "$[0]", "variant"))


def is_json_object(body: Column | str) -> Column:
    """True when the body is exactly one complete JSON object."""
    return body_object(body, "articles:variant").isNotNull()


def body_articles(body: Column | str) -> Column:
    """The typed top-level 'articles' array of a JSON-object body, else null.

    Missing fields are null; an element that is null or no object is null.
    The body is parsed once, into variants, because one element of another
    type would make a typed array null as a whole.
    """
    def is_object(v: Column) -> Column:
        return F.schema_of_variant(v).startswith("OBJECT")

    def text(v: Column, name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "string").alias(name)

    def article(v: Column) -> Column:
        source = F.try_variant_get(v, "$.source", "variant")
        return F.when(is_object(v), F.struct(
            text(v, "author"), text(v, "description"), text(v, "publishedAt"),
            F.when(is_object(source), F.struct(text(source, "id"), text(source, "name")))
            .alias("source"),
            text(v, "title"), text(v, "url"), text(v, "urlToImage")))

    return F.transform(body_object(body, "articles:array<variant>")["articles"], article)


def has_articles_array(body: Column | str) -> Column:
    """True when the body is a JSON object holding an 'articles' array."""
    return body_object(body, "articles:array<variant>")["articles"].isNotNull()


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Exact repeats once: rows that share a response_id are copies."""
    return responses.dropDuplicates(["response_id"])


def decode_responses(responses: DataFrame) -> DataFrame:
    """Whether each distinct body decoded, and what its top level holds."""
    top = body_object("body", "status:variant,totalResults:variant,articles:array<variant>")
    parsed = F.col("_top").isNotNull()
    status, total = F.col("_top.status"), F.col("_top.totalResults")
    return (responses.select("response_id", "request_id", "status", "body", top.alias("_top"))
            .select("response_id", "request_id", "status", parsed.alias("parsed"),
                    F.when(F.schema_of_variant(status) == "STRING",
                           F.try_variant_get(status, "$", "string")).alias("api_status"),
                    F.when(F.schema_of_variant(total).isin(*_INTEGER_KINDS),
                           F.try_variant_get(total, "$", "bigint")).alias("total_results"),
                    F.when(F.col("_top.articles").isNotNull(), F.size("_top.articles"))
                    .cast("int").alias("n_articles"),
                    F.when(~parsed, F.col("body")).alias("corrupt_body"))
            .dropDuplicates(["response_id"]))


def select_articles(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each response projected to its typed article array (repeats kept).

    ``keep`` carries request columns through, which the bare projection drops.
    """
    return responses.select("response_id", *keep, body_articles("body").alias("articles"))


def explode_articles(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per article element, with its 0-based position.

    Null or empty arrays give no row; a null element gives a row with null col.
    """
    return elements_with_position(select_articles(responses, keep), "articles",
                                  ("response_id", *keep))


def flat_columns(struct_col: str = "col") -> list[Column]:
    """The eight article leaves as flat lower-case columns."""
    return [F.col(f"{struct_col}.{path}").alias(name) for path, name in FLAT_FIELDS]


def flatten_articles(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Article fields lifted into flat columns, values unchanged."""
    return (explode_articles(responses, keep)
            .select("response_id", *keep, "pos", *flat_columns("col")))


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses without a usable article list, with the first reason.

    Reasons in order: 'transport_error' (no status), 'http_error' (status not
    200), 'unparseable' (no complete JSON object), 'no_articles'.
    """
    staged = responses.withColumn("_top", body_object("body", "articles:array<variant>"))
    reason = (F.when(F.col("status").isNull(), "transport_error")
              .when(F.col("status") != 200, "http_error")
              .when(F.col("_top").isNull(), "unparseable")
              .when(F.col("_top.articles").isNull(), "no_articles"))
    return (staged.select("response_id", "request_id", "status", reason.alias("reason"),
                          "error", "body")
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["response_id"]))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses that pass quarantine: status 200 and an article array."""
    return responses.where((F.col("status") == 200) & has_articles_array("body"))


def request_status_summary(responses: DataFrame) -> DataFrame:
    """API calls and requests per HTTP status (null status is its own row)."""
    return (responses
            .select("response_id", "status", "request_id",
                    has_articles_array("body").alias("_ok"))
            .dropDuplicates(["response_id"])
            .groupBy("status")
            .agg(F.count("*").alias("calls"),
                 F.count_distinct("request_id").alias("requests"),
                 F.sum(F.col("_ok").cast("long")).alias("with_articles")))


def latest_response_per_request(responses: DataFrame) -> DataFrame:
    """The response with the greatest (requested_at, response_id) per request.

    A partial max_by aggregate: each map task keeps one row per request
    before the shuffle, so heavily retried requests do not pile up.
    """
    order = F.struct("requested_at", "response_id")
    cols = [c for c in responses.columns if c != "request_id"]
    return (responses.groupBy("request_id")
            .agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select("request_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def validate_articles(responses: DataFrame) -> DataFrame:
    """Article elements that cannot be stored or fetched as they are.

    Codes: 'no_url', 'bad_url', 'no_title', 'bad_published_at', 'no_source'.
    """
    flat = flatten_articles(responses)
    blank = lambda c: F.coalesce(F.trim(F.col(c)) == "", F.lit(True))
    url_ok = F.col("url").rlike(r"(?i)^https?://(?:[^/?#@]*@)?[^/?#@:]")
    checks = [
        ("no_url", blank("url")),
        ("bad_url", ~blank("url") & ~F.coalesce(url_ok, F.lit(False))),
        ("no_title", blank("title")),
        ("bad_published_at", parse_iso_utc("publishedat").isNull()),
        ("no_source", F.col("source_name").isNull()),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]),
                        lambda x: x.isNotNull())
    return (flat.select("response_id", "pos", "url", F.array_sort(problems).alias("problems"))
            .where(F.size("problems") > 0)
            .dropDuplicates(["response_id", "pos"]))


def infer_response_schema(responses: DataFrame) -> DataFrame:
    """Every JSON path present in the parseable bodies, its kinds and body count.

    Paths are walked one nesting level per step with ``variant_explode``.
    Each level is checkpointed to the session's checkpoint folder (values only
    where another level lies below them), so a
    level is computed once from the one before it and lineage stays short;
    the walk stops at the first empty level. One aggregation at the end
    counts distinct bodies per path.
    """
    spark = responses.sparkSession
    level = (responses.select("response_id", parse_body("body").alias("value"))
             .where(F.col("value").isNotNull())
             .select("response_id", F.lit("").alias("path"), "value"))
    kind = F.lower(F.regexp_extract(F.schema_of_variant("value"), r"^[A-Z]+", 0))
    kind_name = (F.when(kind == "object", "object").when(kind == "array", "array")
                 .when(kind == "string", "string").when(kind == "boolean", "boolean")
                 .when(kind.isin("bigint", "int", "smallint", "tinyint"), "integer")
                 .when(kind.isin("decimal", "double", "float"), "number"))
    nested = F.when(kind.isin("object", "array"), F.col("value"))
    found = []
    while True:
        level = (level.select("response_id", "path", kind_name.alias("kind"),
                              nested.alias("value")).checkpoint(eager=True))
        found.append(level.drop("value"))
        children = spark.sql(
            "SELECT t.response_id, CASE WHEN e.key IS NULL THEN t.path || '[]' "
            "ELSE t.path || '.' || e.key END AS path, e.value "
            "FROM {level} t, LATERAL variant_explode(t.value) e", level=level)
        if children.isEmpty():
            break
        level = children
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    return (paths.groupBy("path")
            .agg(F.array_sort(F.collect_set("kind")).alias("kinds"),
                 F.count_distinct("response_id").alias("n_bodies")))


__all__ = [
    "body_articles", "body_object", "decode_responses",
    "distinct_responses", "elements_with_position", "explode_articles", "flat_columns", "flatten_articles",
    "has_articles_array", "infer_response_schema", "is_json_object",
    "latest_response_per_request", "parse_body",
    "quarantine_bad_responses", "request_status_summary", "select_articles",
    "usable_responses", "validate_articles",
]
