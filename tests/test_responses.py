"""Response decoding and unnesting on generated bodies, including broken ones."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.operators import responses as R

TEXT = st.one_of(st.none(), st.text(max_size=8))
ARTICLE = st.one_of(
    st.none(),
    st.fixed_dictionaries({}, optional={
        "url": TEXT, "title": TEXT, "author": TEXT, "publishedAt": TEXT,
        "source": st.one_of(st.none(), st.fixed_dictionaries({}, optional={"id": TEXT,
                                                                         "name": TEXT})),
        "unknownField": st.integers()}))


@st.composite
def bodies(draw):
    kind = draw(st.sampled_from(["ok", "empty", "noarticles", "cut", "null", "html"]))
    if kind == "ok":
        return json.dumps({"status": "ok", "articles": draw(st.lists(ARTICLE, max_size=5))})
    if kind == "empty":
        return '{"articles":[]}'
    if kind == "noarticles":
        return '{"status":"error","code":"rateLimited"}'
    if kind == "cut":
        return json.dumps({"articles": draw(st.lists(ARTICLE, min_size=1, max_size=3))})[:-3]
    if kind == "html":
        return "<html><body>Server error</body></html>"
    return None


def _expected(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return []
    arts = doc.get("articles") if isinstance(doc, dict) else None
    return arts if isinstance(arts, list) else []


@settings(max_examples=25, deadline=None)
@given(st.lists(bodies(), min_size=1, max_size=12))
def test_flatten_matches_python_json(spark, items):
    # Made-up API responses for the test.
    df = spark.createDataFrame([(i, i, 200, b) for i, b in enumerate(items)],
                               "response_id long, request_id long, status int, body string")
    got = sorted((r.response_id, r.pos, r.url, r.title, r.source_name)
                 for r in R.flatten_articles(df).collect())
    want = []
    for i, b in enumerate(items):
        for pos, a in enumerate(_expected(b)):
            a = a or {}
            src = a.get("source") or {}
            want.append((i, pos, a.get("url"), a.get("title"), src.get("name")))
    assert got == sorted(want)
    decoded = {r.response_id: (r.parsed, r.n_articles) for r in R.decode_responses(df).collect()}
    for i, b in enumerate(items):
        doc = _document(b)
        parsed = isinstance(doc, dict)
        arts = doc.get("articles") if parsed else None
        assert decoded[i] == (parsed, len(arts) if isinstance(arts, list) else None)


def _document(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_one_rule_for_complete_objects_and_odd_elements(spark):
    # Made-up API bodies for the test.
    cases = {
        1: ('{"articles":[{"url":"u"}]} {"x":1}', False, None),
        2: ('{"articles":[{"url":"u"}]} junk}', False, None),
        3: ('{"status":"a","status":"b","articles":[{"url":"u"}]}', True, ["u"]),
        4: ('{"articles":[{"url":"u"},7,"s",null,{"url":"v"}]}', True, ["u", None, None, None, "v"]),
        5: ('{"articles":{"url":"u"}}', True, None),
        6: ('{"a":1}],[{"b":1}', False, None),
        7: ("null", False, None),
        8: (' {"articles":[]}\n', True, []),
    }
    df = spark.createDataFrame([(i, i, 200, None, c[0]) for i, c in cases.items()],
                               "response_id long, request_id long, status int, error string, "
                               "body string")
    decoded = {r.response_id: r for r in R.decode_responses(df).collect()}
    arrays = {r.response_id: r.articles for r in R.select_articles(df).collect()}
    refused = {r.response_id: r.reason for r in R.quarantine_bad_responses(df).collect()}
    for i, (body, whole, urls) in cases.items():
        assert decoded[i].parsed is whole, body
        assert decoded[i].corrupt_body == (None if whole else body)
        assert decoded[i].n_articles == (None if urls is None else len(urls)), body
        assert (arrays[i] if arrays[i] is None else [a and a.url for a in arrays[i]]) == urls
        expected = "unparseable" if not whole else "no_articles" if urls is None else None
        assert refused.get(i) == expected, body
    assert decoded[3].api_status == "b"
