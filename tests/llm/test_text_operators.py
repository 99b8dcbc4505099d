"""Operators on texts against brute-force versions, exact round trips and held-out labels."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from txscore.llm import packing, queries
from txscore.llm.components import connected_components
from txscore.llm.language import fit_text_model, identify_languages
from txscore.llm.licenses import SignatureRule, scan_licenses, signature_rules
from txscore.llm.mixing import mix_sources, poisson_cdf
from txscore.llm.repeats import cut, remove_repeats
from txscore.llm.simhash import near_duplicates
from txscore.llm.suffixes import suffix_order
from txscore.llm.toxicity import fit_toxicity, score_toxicity, segments


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source) for i, t in enumerate(texts)], "doc_id long, text string, source string")


# Mixing

def test_poisson_cdf_has_the_mean():
    for mean in (0.0, 0.3, 1.0, 40.0, 900.0, 1e6):
        least, cdf = poisson_cdf(mean)
        assert least + sum(1 - c for c in cdf) == pytest.approx(mean, rel=1e-7, abs=1e-6)


def test_mixing_reaches_target_shares(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten bytes.").alias("text"),
                                    F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"))
    mixed = mix_sources(docs, {"small": 3.0, "absent": 5.0}, 1.0, volume=2.0)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["small"] == pytest.approx(9000, rel=0.05) and sizes["big"] == pytest.approx(3000, rel=0.1)
    assert mixed.groupBy("doc_id").agg((F.max("copy") == F.count("*")).alias("ok")).where("NOT ok").count() == 0


def test_copies_follow_a_plain_inversion(spark):
    """Every document's count is the Poisson quantile of its hashed number, also at a very high rate."""
    docs = spark.createDataFrame([(0, "x" * 10, "rare"), *((i, "ten bytes.", "big") for i in range(1, 3000))],
                                 "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"rare": 300.0}, 1.0, volume=100.0)
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(11), "doc_id", F.xxhash64("text")), 11) * F.lit(2.0 ** -53)
    for doc, source, u in docs.select("doc_id", "source", uniform).collect():
        rate = 300 / 301 * 100 * 3000 if source == "rare" else 1 / 301 * 100 * 3000 / 2999
        if source == "rare":
            assert abs(counts[doc] - rate) < 6 * rate ** 0.5
            continue
        k, term = 0, np.exp(-rate)
        total = term
        while total <= u:
            k += 1
            term *= rate / k
            total += term
        assert counts.get(doc, 0) == k


def test_mixing_odd_rows(odd_documents, no_documents):
    mixed = mix_sources(odd_documents, {"a": 1.0}, 1.0, volume=50.0)
    assert sorted(mixed.columns) == sorted(odd_documents.columns)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} == {None, 1, 2, 3, 4, 5, 6, 7, 8}
    assert mix_sources(no_documents, {"a": 1.0}, 1.0).count() == 0


# Licenses

def test_phrases_are_found_where_their_words_stand(spark):
    rng = random.Random(1)
    words = ["CC", "by", "nc", "under", "the", "MIT", "license", "apache", "version", "2", "é", "x1"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "/"]) for _ in range(40)) for _ in range(200)]
    texts += ["cc-by-nc cc by nc", "Licensed under the Apache License, Version 2.0", None, ""]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for row in scan_licenses(documents(spark, texts), phrases).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(label, i, i + len(p.split()) - 1) for p, label in phrases.items()
                  for i in range(len(found)) if found[i:i + len(p.split())] == p.split()]
        assert row.n_words == len(found)
        assert sorted((h.label, h.first, h.last) for h in row.phrase_hits) == sorted(places)


def test_contained_detections_are_suppressed(spark):
    texts = ["Released under the GNU Lesser General Public License version 2.1.", "Creative Commons Attribution 4.0",
             "the mit and the bsd"]
    found = {r.doc_id: [d.label for d in r.detections] for r in scan_licenses(documents(spark, texts), {}).collect()}
    assert found == {0: ["lgpl-2.1"], 1: ["cc-by-4"], 2: []}


def test_license_texts_are_found_without_their_names(spark):
    expected = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction': "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:\n1. Redistributions of source code must retain": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that": "isc", "Permission was granted to use the hall for any purpose.": None}
    found = {r.doc_id: [d.label for d in r.detections] for r in scan_licenses(documents(spark, list(expected)), {}).collect()}
    assert [found[i] for i in range(len(expected))] == [[label] if label else [] for label in expected.values()]


def test_suppression_matches_all_pairs_and_takes_long_texts(spark):
    rng = random.Random(5)
    rules = [SignatureRule(f"r{i}", "licen", " ".join(["license", *words]), 1 + i % 4)
             for i, words in enumerate([[], ["a"], ["a", "b"], ["a", "b", "a"], ["b"], ["a", "license"], [], ["a"]])]
    texts = [" ".join(rng.choice(["license", "a", "b"]) for _ in range(60)) for _ in range(80)] + ["license a " * 40_000]
    for row in scan_licenses(documents(spark, texts), {}, rules).collect():
        if row.doc_id == 80:
            assert len(row.detections) == 60_000
            continue
        hits = [(r.label, r.priority, len(texts[row.doc_id][:m.start()].split()), len(r.wording.split()))
                for r in rules for m in re.finditer(f" {r.wording}(?= )", f" {texts[row.doc_id]} ")]
        hits = [(label, p, first, first + n - 1) for label, p, first, n in hits]
        kept = {h for h in hits if not any(g[2] <= h[2] and g[3] >= h[3] and (
            g[1] > h[1] or (g[1] == h[1] and g[3] - g[2] > h[3] - h[2])) for g in hits)}
        assert {(d.label, d.priority, d.first, d.last) for d in row.detections} == kept


def wording_of(pattern, rng):
    """A text that a rule's wording matches, with random options and alternatives."""
    text = re.sub(r"([^()\]])\?", lambda m: rng.choice([m[1], ""]), pattern)
    text = re.sub(r"\[(\w+)\]", lambda m: rng.choice(m[1]), text)
    while "(" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: rng.choice(m[1].split("|") + [""] * len(m[2])), text)
    return text


def test_every_wording_is_found(spark):
    rng = random.Random(7)
    assert len(signature_rules()) > 300
    texts = sorted({wording_of(rule.wording, rng) for rule in signature_rules() for _ in range(6)})
    for row in scan_licenses(documents(spark, texts), {}).collect():
        assert (0, row.n_words - 1) in {(d.first, d.last) for d in row.detections}, texts[row.doc_id]


def test_short_names_with_versions_are_found(spark):
    expected = {"GPLv3": "gpl-3", "LGPLv2.1+": "lgpl-2.1", "the AGPLv3.": "agpl-3", "Expat license": "mit",
                "Apache-2.0": "apache-2", "BSL license 1.1": "busl-1.1", "BSL-1.0": "boost-1", "MPL-2.0": "mpl-2", "BSD-3-Clause": "bsd-3-clause", "CC-BY-SA-4.0": "cc-by-sa-4",
                "the apache2 server, python 2.0": None}
    found = {r.doc_id: [d.label for d in r.detections] for r in scan_licenses(documents(spark, list(expected)), {}).collect()}
    assert [found[i] for i in range(len(expected))] == [[label] if label else [] for label in expected.values()]


# Repeated strings

def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    marks = [bytearray(len(b)) for b in data]
    for b, mark in zip(data, marks):
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                mark[i:i + length] = b"\1" * length
    return [(sum(m), len(re.findall(b"\1+", bytes(m))), bytes(x for x, y in zip(b, m) if not y)) for b, m in zip(data, marks)]


@pytest.mark.parametrize("length", [5, 80])
def test_repeated_strings_are_removed_exactly(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choice("abé") for _ in range(rng.choice([0, 3, 60, 300]))) for _ in range(60)]
    texts += [texts[3][:200] + "x" + texts[4][50:], "a" * 3000, "ab" * 700, texts[5], None, "tail " + texts[2][-90:]]
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(spark, texts), length=length).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats(texts, length)


@pytest.mark.parametrize("length", [100, 150])
def test_a_common_passage_in_many_surroundings_is_split(spark, length):
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdefgh") for _ in range(150))
    texts = ["".join(rng.choice("abcd") for _ in range(90)) + passage + rng.choice(["", "xy", "same ending"])
             + "".join(rng.choice("abcd") for _ in range(90)) for _ in range(80)]
    texts += texts[:2]
    expected = without_repeats(texts, length)
    for bucket in (1, 2000, 1 << 18):
        got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept))
               for r in remove_repeats(documents(spark, texts), length=length, bucket=bucket).collect()}
        assert [got[i] for i in range(len(texts))] == expected


def test_repeats_odd_rows(odd_documents, no_documents):
    rows = remove_repeats(odd_documents, length=20).collect()
    assert len(rows) == 10
    assert {r.doc_id: r.n_removed for r in rows}[8] == 35 and {r.doc_id: r.n_bytes for r in rows}[2] == 0
    assert remove_repeats(no_documents).count() == 0


def test_cut_joins_touching_spans():
    assert cut(b"0123456789", [(6, 8), (1, 3), (3, 5), (2, 4)]) == (b"0589", 6, 2)


def test_suffix_order():
    rng = np.random.default_rng(0)
    for n in [*range(30), 400]:
        text = rng.integers(1, 4, n)
        assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


# SimHash

def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"Word{i}" for i in range(500)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=150)
        for _ in range(8):
            texts.append(" ".join(base))
            base[rng.randrange(150)] = rng.choice(words)
    texts += [None, "", "one", "One", "two words"]
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in rows} == dict(enumerate(zip(prints, root)))


def test_near_duplicates_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 10 and groups[6] == 1 and groups[3] == groups[4] == 2 and groups[None] is None
    assert near_duplicates(no_documents).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(59, 100), (3, 3), (None, 4), (900, 901)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {7: 7, **dict.fromkeys(range(20, 60), 7), **dict.fromkeys(range(100, 161), 7), 900: 900, 901: 900}


# Packing

def test_long_white_space_is_encoded_like_any_other():
    from tokenizers import Tokenizer
    tokenizer, bpe = Tokenizer.from_file(queries.tokenizer_path()), packing.load_tokenizer(queries.tokenizer_path())
    for text in ("a" + " " * 60_000 + "b", "\n" * 50_001 + "it's", " \n" * 40_000 + "\u3000y", " " * 50_000, "",
                 "end  <|endoftext|>\n it", "a" + " " * 60_000 + "<|endoftext|><|endoftext|>"):
        assert packing.encode_text(bpe, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(packing.encode_text(bpe, "a" + " " * 1_500_000 + "b")) > 2     # more than the word splitter can hold


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    texts = ["Hello  world,\n\n it's 2024!  ", "", None, "<|endoftext|> ñandú 漢字\u00a0x", "don't we'll I'M", "a" * 3000,
             *[" ".join(f"tok{i * j % 71}" for j in range(400)) for i in range(12)]]
    docs = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, queries.tokenizer_path(), length=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes()) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        ends = [0, *np.cumsum([r.length for r in sorted(rows, key=lambda r: r.offset)])]
        assert [r.offset for r in sorted(rows, key=lambda r: r.offset)] == ends[:-1] and ends[-1].bit_count() == 1


def test_packed_sequences_hold_their_tokens(spark):
    """Sequences decode to the documents that lie in them, so training needs no other table."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    bpe = packing.load_tokenizer(queries.tokenizer_path())
    texts = ["Hello  world, it's 2024!", None, "ñandú 漢字 " * 700, *[f"text {i} of many" for i in range(40)]]
    packed = corpus_pipeline.pack_sequences(spark, documents(spark, texts), os.devnull)
    read = [(r.doc_id, r.start, r.ids) for r in packed.orderBy("sequence_id", "offset").collect()]
    for doc, text in enumerate(texts):
        *ids, end = [i for _, _, part in sorted(r for r in read if r[0] == doc) for i in part]
        assert bpe.decode(ids) == (text or "") and end == 1


def test_sequences_keep_the_target_mix():
    queues = {0: [(i, 500) for i in range(120)], 1: [(200 + i, 50) for i in range(800)]}
    pieces = packing.fill_sequences(queues, {0: 30.0}, {0: 0.6, 1: 0.4}, 1000)
    share = defaultdict(int)
    for doc, _, n, sequence, _ in pieces:
        share[sequence] += n * (doc < 200)
    assert sum(n for _, _, n, _, _ in pieces) == 100_000 and all(530 <= share[s] <= 670 for s in range(99))


def test_packing_odd_rows(odd_documents, no_documents):
    rows = packing.pack(odd_documents, queries.tokenizer_path()).where("start = 0").collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 8]
    assert packing.pack(no_documents, queries.tokenizer_path()).count() == 0


def test_many_small_sources_are_spread_evenly(spark):
    """In a table stored by source, about half of every source's tokens stand in the first half of the sequences."""
    docs = spark.createDataFrame([(i, " ".join(f"w{i * j % 71}" for j in range(150)), f"s{i // 8:03}") for i in range(1200)],
                                 "doc_id long, text string, source string")
    rows = packing.pack(docs, queries.tokenizer_path(), length=1024).collect()
    middle, early, every = np.median([r.sequence_id for r in rows]), Counter(), Counter()
    for r in rows:
        every[r.doc_id // 8] += r.length
        early[r.doc_id // 8] += r.length * (r.sequence_id < middle)
    assert len(every) == 150 and all(0.4 < early[s] / every[s] < 0.6 for s in every)


def test_turns_cover_every_document_once():
    rng = np.random.default_rng(3)
    sources, sizes = rng.integers(0, 40, 300), rng.integers(1, 400, 300)
    placed = [0] * 300
    for doc, start, n in zip(*packing.take_turns(sources, sizes)):
        assert start == placed[doc] and 0 < n <= packing.LEAST_PIECE
        placed[doc] += n
    assert placed == sizes.tolist()


# Toxicity

def test_segments_are_the_maximal_ones():
    """Against the recursive definition: the best segment, then the same on either side of it."""
    def plain(scores, at=0):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   key=lambda s: (s[0], s[1]), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return plain(scores[:i], at) + [(at + i, at + j - 1, best[0])] + plain(scores[j:], at + j)

    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-2, -1, 1, 2, 3]) + rng.random() / 100 for _ in range(rng.randrange(14))]
        assert [(a, b, pytest.approx(s)) for a, b, s in segments(scores)] == plain(scores)


def test_segments_take_linear_time():
    started = time.process_time()
    assert len(segments([2.0, *[-1.0, 0.5] * 100_000])) > 1
    scores = [1.0 + i / 1000 if i % 2 == 0 else -1.5 for i in range(100_000)]
    segments(scores + [-1.0] + [0.001] * 100_000)
    assert time.process_time() - started < 5


def test_toxicity_on_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    judged = (queries.toxic_documents(spark, data).where("held_out")
              .join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").select("toxic", "predicted").toPandas())
    assert (judged.toxic == judged.predicted).mean() > 0.96 and judged[judged.toxic == 1].predicted.mean() > 0.75


def test_toxicity_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (5, 0), (8, None), (77, 1)], "doc_id long, toxic int")
    for docs, known in ((odd_documents, labels), (odd_documents, labels.limit(0)), (no_documents, labels)):
        scores = [r.score for r in score_toxicity(docs, fit_toxicity(docs, known, F.lit(True))).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("bad, good, letters, space", [
    ("grapple", "grapes", ["some", "other", "word", "here", "stand", "again", "never", "quite", "often", "below"], " "),
    ("撕咬", "安静", list("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往"), "")])
def test_toxic_words_count_whole_and_anywhere(spark, bad, good, letters, space):
    """Made-up documents: a toxic word that begins like a clean one, and one deep in text without spaces."""
    rng = random.Random(9)
    texts = [space.join(rng.choices(letters, k=30) + [(good, bad)[i % 2]] * 3 + rng.choices(letters, k=5)) for i in range(600)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels, F.col("doc_id") < 500)).where("doc_id >= 500").collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scored)


# Languages

def test_languages_of_documents_and_pages(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = queries.language_of_texts(spark, data)
    true = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", F.col("lang").alias("true"))
    assert found.join(true, "doc_id").agg(F.avg((F.col("lang") == F.col("true")).cast("int"))).first()[0] > 0.98


def test_other_evidence_decides_unclear_texts(spark):
    model = fit_text_model(spark.createDataFrame(
        [(i, t, t[:2]) for i, t in enumerate(["aa aab aba"] * 5 + ["zz zzy zyz"] * 5)], "doc_id long, text string, lang string"))
    rows = [(i, "aa aab", "aa", "x.aa.com") for i in range(30)] + [(50 + i, "zz zzy", "zz", "y.zz.org") for i in range(30)]
    rows += [(100, "qq", "zz", None), (101, "qq", None, "x.aa.com"), (102, "qq", None, "new.zz.org"), (103, None, "zz", "y.zz.org")]
    got = {r.id: r.lang for r in identify_languages(
        spark.createDataFrame(rows, "id long, text string, declared string, host string"), model, ["id"]).collect()}
    assert (got[0], got[50], got[100], got[101], got[102], got[103]) == ("aa", "zz", "zz", "aa", "zz", None)


def test_language_odd_rows(odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        found = identify_languages(docs.withColumn("declared", F.col("lang")), fit_text_model(docs), ["doc_id"], host_col="source")
        assert found.count() == docs.count() and found.where("confidence < 0 OR confidence > 1").count() == 0


def test_rare_languages_are_learnt(spark):
    rows = [(i, f"aa aab {i}", "aa") for i in range(3000)] + [(i, "zz zzy zyz", "zz") for i in (3001, 3002)]
    model = fit_text_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=20)
    assert model.languages == ["aa", "zz"]
    likely = model.likelihoods("zzy zyz")
    assert likely[1] > likely[0]


# The pipeline

def test_pipeline_stages_take_odd_rows(spark, odd_documents, no_documents):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    for docs in (odd_documents, no_documents):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, os.devnull).cache()
            assert name == "packing" or docs.columns == columns
        assert docs.where("length <= 0").count() == 0


def test_pipeline_keeps_one_of_repeated_rows(spark):
    """Long texts that stand in several rows, also with equal or no ids, come out whole and once."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(8)
    one, other, alone = (" ".join(f"word{rng.randrange(10_000)}" for _ in range(80)) for _ in range(3))
    rows = [(5, one), (5, one), (None, one), (7, one), (None, other), (None, other), (9, alone)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, os.devnull)
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, os.devnull).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (None, other), (9, alone)], key=str)


def test_pipeline_keeps_a_corpus_without_labels(spark, odd_documents):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, os.devnull).count() == docs.count()
