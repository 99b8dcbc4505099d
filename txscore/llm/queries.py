"""The operators of this package applied to the tables of a dataset folder, with production parameters.

Every function takes ``(spark, data_dir)``, reads whole tables and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.llm import vectors
from txscore.llm.graph_search import nearest_by_cosine
from txscore.llm.inner_products import top_products
from txscore.llm.language import fit_text_model, identify_languages
from txscore.llm.licenses import scan_licenses
from txscore.llm.mixing import mix_sources
from txscore.llm.packing import pack
from txscore.llm.quality import score_quality
from txscore.llm.repeats import remove_repeats
from txscore.llm.simhash import near_duplicates
from txscore.llm.toxicity import fit_toxicity, score_toxicity
from txscore.llm.url_rules import UrlRule, host_and_path, judge_urls

# Target shares of the training mixture: named sources, and all others together.
SOURCE_WEIGHTS = {"src0": 0.25, "src1": 0.06, "src2": 0.06}
REST_WEIGHT = 0.63

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Addresses that seldom lead to prose, over "." + host + path, in order.
URL_PATTERNS = (
    ("block", "*.ads.*/**"), ("block", "*.doubleclick.*/**"), ("block", "*.tracker.*/**"), ("block", "*.spam*/**"),
    ("block", "**/login**"), ("block", "**/cart/**"), ("block", "**/checkout**"), ("block", "**/wp-admin/**"),
    ("block", "**/tag/*/page/**"), ("block", "**/calendar/????-??**"), ("block", "**.zip"), ("block", "**.exe"),
)

LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target shares, in random order."""
    return mix_sources(read(spark, data_dir, "documents"), SOURCE_WEIGHTS, REST_WEIGHT)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address, and the rule or pattern that gave it."""
    found = judge_urls(read(spark, data_dir, "pages"), URL_RULES, URL_PATTERNS)
    return found.select("page_id", "host", "path", "rule", "verdict", "pattern")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document states: fixed phrases with their places, and the labels of all rules.

    ``score`` is how sure the surest finding is: a fixed phrase or a versioned grant 1, a bare name 0.25.
    """
    found = scan_licenses(read(spark, data_dir, "documents"), LICENSE_PHRASES)
    starts = F.transform("phrase_hits", lambda h: h["first"])
    base = F.array_distinct(F.transform("phrase_hits", lambda h: h["label"]))
    own = F.transform("detections", lambda h: h["label"])
    surest = F.coalesce(F.array_max(F.transform("detections", lambda h: h["priority"])), F.lit(0)) / 4
    return found.select(
        "doc_id", "n_words", F.size("phrase_hits").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.when(F.size("phrase_hits") > 0, F.lit(1.0)).otherwise(surest).cast("double").alias("score"))


def similar_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth vector with all others, exactly."""
    rows = read(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"),
        vectors.is_finite(F.col("embedding")).alias("__finite")).where("__finite")
    return top_products(rows, F.col("vec_id") % 20 == 0, 20).withColumn("score", F.col("score").cast("long"))


def similar_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine that the graph index finds for every fiftieth vector."""
    return nearest_by_cosine(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5,
                             vector_col="embedding")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled documents outside the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labelled documents outside the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "statistics")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    found = near_duplicates(read(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of the documents lies in sequences of 2048 tokens that mirror the corpus's mix of sources."""
    return pack(read(spark, data_dir, "documents"), tokenizer_path()).drop("ids")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 200 bytes that occur twice are removed, and what is left."""
    found = remove_repeats(read(spark, data_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_of_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and page; exactly one of doc_id and page_id is set.

    Documents bring their text and source; pages also the language that their markup declares and their
    address.  The text model is learnt from documents with a known language.
    """
    docs, pages = read(spark, data_dir, "documents"), read(spark, data_dir, "pages")
    html = F.col("html")
    visible = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"(?s)<[^>]*>", " ")
    declared = F.nullif(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1), F.lit(""))
    records = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text",
                          F.lit(None).cast("string").alias("declared"), F.col("source").alias("host")).union(
        pages.select(F.lit(None).cast("long"), "page_id", visible, declared,
                     F.nullif(host_and_path(F.col("url"))[0], F.lit(""))))
    return identify_languages(records, fit_text_model(docs), ["doc_id", "page_id"])
