"""Parameter rows to API requests: validation, de-duplication and URLs.

Any flat parameter table works: every column other than the key and the
bookkeeping columns is one API query parameter, named as the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BASE = "https://api.news.example/v2/everything"
BOOKKEEPING = ("request_id", "created_at")

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"


def parameter_columns(params: DataFrame, exclude: tuple[str, ...] = BOOKKEEPING) -> list[str]:
    """The API parameter columns, in table order."""
    return [c for c in params.columns if c not in exclude]


def build_requests(params: DataFrame, base: str = DEFAULT_BASE, key: str = "request_id",
                   exclude: tuple[str, ...] = BOOKKEEPING) -> DataFrame:
    """One request URL per parameter row.

    Each non-null parameter becomes ``name=value`` with the value UTF-8
    form-encoded (letters, digits and ``.-*_`` kept, space as '+', other
    bytes as %XX); pairs are joined by '&' in column order.
    """
    pairs = [F.when(F.col(c).isNotNull(),
                    F.concat(F.lit(f"{c}="), F.url_encode(F.col(c).cast("string"))))
             for c in parameter_columns(params, exclude)]
    query = F.concat_ws("&", *pairs) if pairs else F.lit("")
    return (params.select(key, query.alias("query"))
            .withColumn("request_url", F.concat(F.lit(base + "?"), F.col("query"))))


def dedupe_requests(params: DataFrame, key: str = "request_id",
                    exclude: tuple[str, ...] = BOOKKEEPING) -> DataFrame:
    """Parameter rows that would send identical requests, collapsed to one.

    Null equals null and strings compare exactly. The group keeps its
    smallest key and its size; a partial aggregate, so one very common
    request does not gather its rows in one task.
    """
    cols = parameter_columns(params, exclude)
    return (params.groupBy(*cols)
            .agg(F.min(key).alias(key), F.count("*").alias("copies"))
            .select(key, "copies", *cols))


def _param_time(c: Column) -> Column:
    """A from/to date parameter as an instant: a bare date is midnight UTC."""
    date_only = F.try_to_timestamp(F.concat(c, F.lit(" 00:00:00+00:00")),
                                   F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    date_time = F.try_to_timestamp(
        F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8), F.lit("+00:00")),
        F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(c.rlike(_DATE), date_only).when(c.rlike(_DATE_TIME), date_time)


def _problems(params: DataFrame) -> Column:
    """Sorted codes of what the API would refuse in a row; absent columns aren't judged."""
    def text(c: str) -> Column:
        return F.col(c) if c in params.columns else F.lit(None).cast("string")

    blank = lambda c: F.coalesce(F.trim(text(c)) == "", F.lit(True))
    start, end = _param_time(text("from_date")), _param_time(text("to_date"))
    checks = [
        ("no_query", blank("q") & blank("sources") & blank("domains")),
        ("bad_date", (text("from_date").isNotNull() & start.isNull())
         | (text("to_date").isNotNull() & end.isNull())),
        ("date_order", F.coalesce(start > end, F.lit(False))),
    ]
    if "page" in params.columns:
        checks.append(("bad_page", F.coalesce(F.col("page") < 1, F.lit(True))))
    if "page_size" in params.columns:
        checks.append(("bad_page_size",
                       F.coalesce(~F.col("page_size").between(1, 100), F.lit(True))))
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c in checks])))


def validate_parameters(params: DataFrame, key: str = "request_id") -> DataFrame:
    """Parameter rows the API would refuse, with sorted problem codes.

    'no_query', 'bad_page', 'bad_page_size', 'bad_date', 'date_order'.
    Rows without problems are not returned.
    """
    return params.select(key, _problems(params).alias("problems")).where(F.size("problems") > 0)


def accepted_parameters(params: DataFrame) -> DataFrame:
    """The parameter rows that pass validation: the ones worth an API call."""
    return params.where(F.size(_problems(params)) == 0)
