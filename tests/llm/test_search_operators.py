"""URL rules and vector searches against brute-force versions."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from txscore.llm import queries
from txscore.llm.graph_search import nearest_by_cosine
from txscore.llm.inner_products import top_products
from txscore.llm.url_rules import GlobAutomaton, UrlRule, judge_urls


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host):])[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max((r.text for r in fits), key=len, default=None)


def test_rules_match_a_plain_reading(spark):
    rng = random.Random(3)
    parts = ["example", "com", "net", "www", "EN", "/en/", "/es/", "/fr/", "/", ".", ".", "?", "#", "é", "x"]
    urls = [rng.choice(["http://", "https://", "", "a://b://"]) + "".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(3000)]
    urls += [None, "", "http://net/es/", "http://a.net/x.com/", "http://www.example.com/en/", "http://m.example.com/en/" + "z" * 5000]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), queries.URL_RULES, [])
    rows = {r.page_id: r for r in found.collect()}
    verdicts = {r.text: r.verdict for r in queries.URL_RULES}
    for i, url in enumerate(urls):
        expected = plain_verdict(url, queries.URL_RULES)
        assert (rows[i].host, rows[i].path, rows[i].rule) == expected, url
        assert rows[i].verdict == verdicts.get(expected[2], "allow")


def test_globs_span_words_of_the_automaton():
    import pyarrow as pa
    globs = ["*." + "a" * 70 + "/**", "**/b?d*z", "*.x/**/y"]
    texts = [".q." + "a" * 70 + "/", ".m/q/bcd--z", ".m/q/bcd--", ".n.x/1/2/y", ".n.x/y", None, ""]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == [0, 1, -1, 2, -1, -1, -1]


def test_patterns_decide_only_without_a_rule(spark):
    pages = spark.createDataFrame([(1, "http://a.com/login"), (2, "http://a.org/login"), (3, "http://a.org/")], "page_id long, url string")
    rows = judge_urls(pages, [UrlRule("allow", "com", "/")], [("block", "**/login**")]).orderBy("page_id").collect()
    assert [(r.rule, r.pattern, r.verdict) for r in rows] == [("com/", None, "allow"), (None, "**/login**", "block"), (None, None, "allow")]


def vectors(spark, n, seed, whole):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, 24)) * rng.lognormal(size=(n, 1))
    rows = np.floor(rows * 8) if whole else rows
    rows[n // 2:n // 2 + n // 4] = rows[3]                     # many equal vectors
    table = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [(n, None), (n + 1, [1.0, None] * 12), (n + 2, [float("nan")] * 24), (n + 3, [float("inf")] * 24)]
    return rows, spark.createDataFrame(table + odd, "vec_id long, vector array<double>")


def test_products_are_exact(spark):
    rows, table = vectors(spark, 3000, 1, whole=True)
    got = {}
    for r in top_products(table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids = np.arange(len(rows))
    for q in range(0, len(rows), 20):
        score = rows @ rows[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:7]
        assert got[q] == [(i, score[i]) for i in best]
    assert len(got) == 150


def test_graph_search_finds_most_neighbours(spark):
    rows, table = vectors(spark, 4000, 2, whole=False)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    got = {}
    for r in nearest_by_cosine(table, F.col("vec_id") % 50 == 0, 5).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for q, found in got.items():
        cosine = unit @ unit[q]
        cosine[q] = -2
        assert all(s == pytest.approx(cosine[i]) for i, s in found.items()) and len(found) == 5
        hits += sum(s >= np.sort(cosine)[-5] - 1e-12 for s in found.values())
    assert hits / (5 * len(got)) > 0.9 and len(got) == 80


def test_searches_take_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.0, 0.0]), (2, [2.0]), (3, None)], "vec_id long, vector array<double>")
    query = F.col("vec_id") == 0
    assert [tuple(r) for r in top_products(few, query, 5).orderBy("rank").collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 0.0)]
    assert [r.vec_id for r in nearest_by_cosine(few, query, 5).collect()] == [2]
    for search in (top_products, nearest_by_cosine):
        assert search(few.limit(0), query, 5).count() == 0
