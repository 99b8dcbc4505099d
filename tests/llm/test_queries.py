"""The queries over a folder of tables against plain versions of what they return."""

import hashlib
import re

import numpy as np
import pytest

from tests.llm.test_search_operators import plain_verdict
from tests.llm.test_text_operators import plain_fingerprint, without_repeats
from txscore.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, data):
    return {r.doc_id: r.text or "" for r in queries.read(spark, data, "documents").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def vectors(spark, data):
    rows = queries.read(spark, data, "embeddings").select("vec_id", "embedding").orderBy("vec_id").collect()
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)


def test_page_verdicts(spark, data):
    found = queries.judge_pages(spark, data)
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    urls = {r.page_id: r.url for r in queries.read(spark, data, "pages").select("page_id", "url").collect()}
    assert {r.page_id: (r.host, r.path, r.rule) for r in found.collect()} == {
        page: plain_verdict(url, queries.URL_RULES) for page, url in urls.items()}


def test_license_columns(spark, data, texts):
    found = queries.license_labels(spark, data)
    assert dict(found.dtypes) == {"doc_id": "bigint", "n_words": "bigint", "n_base": "bigint", "first_word": "bigint",
                                  "last_word": "bigint", "base_labels": "string", "labels": "string", "score": "double"}
    for r in found.collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        places = [(i, label) for phrase, label in queries.LICENSE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert tuple(r)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_repeated_substrings_of_documents(spark, data, texts):
    ids = sorted(texts)
    expected = {i: (len(texts[i].encode()), removed, spans, hashlib.sha256(kept).hexdigest())
                for i, (removed, spans, kept) in zip(ids, without_repeats([texts[i] for i in ids], 200))}
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_substrings(spark, data).collect()} == expected


def test_fingerprints_in_hexadecimal(spark, data, texts):
    rows = queries.near_duplicate_groups(spark, data).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{plain_fingerprint(t):016x}" for i, t in texts.items()}


def test_products_of_whole_numbers(spark, data, vectors):
    ids, rows = vectors
    whole = np.floor(rows * 64)
    found = {}
    for r in queries.similar_by_product(spark, data).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(ids[ids % 20 == 0].tolist())
    for at in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:20]
        assert found[ids[at]] == [(ids[i], scores[i]) for i in best]


def test_cosines_of_neighbours(spark, data, vectors):
    ids, rows = vectors
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    found = queries.similar_by_cosine(spark, data).collect()
    place = {v: i for i, v in enumerate(ids.tolist())}
    assert len(found) == 5 * (ids % 50 == 0).sum()
    assert all(r.score == pytest.approx(unit[place[r.query_id]] @ unit[place[r.vec_id]]) for r in found)


def test_mixed_and_packed_documents(spark, data, texts):
    mixed = queries.mix_documents(spark, data)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= set(texts)
    pieces = queries.pack_documents(spark, data).toPandas()
    assert set(pieces.doc_id) == set(texts)
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    sizes = pieces.groupby("sequence_id").length.sum()
    assert (sizes <= 2048).all() and (sizes == 2048).mean() > 0.9


def test_pipeline_of_all_stages(spark, data, texts):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    pieces = corpus_pipeline.run(spark, data).select("doc_id", "length").toPandas()
    assert set(pieces.doc_id) <= set(texts) and len(set(pieces.doc_id)) > 0.3 * len(texts) and (pieces.length > 0).all()
