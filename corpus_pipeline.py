"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)`` that returns a DataFrame.
All but the last return the columns of ``documents``, so any of them can be left
out, repeated or run alone.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.llm.language import fit_text_model, identify_languages
from txscore.llm.mixing import mix_sources
from txscore.llm.packing import pack
from txscore.llm.queries import REST_WEIGHT, SOURCE_WEIGHTS, read, tokenizer_path
from txscore.llm.repeats import remove_repeats
from txscore.llm.simhash import near_duplicates
from txscore.sources.state import written

# A document stays if its most probable language is at least this probable.
LEAST_CONFIDENCE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text shows no language clearly: those without letters, and even mixtures.

    Rows without an id are judged by none of their own and stay.  So do all rows of a corpus without any
    language label, from which no language can be learnt.
    """
    model = fit_text_model(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs.withColumn("declared", F.lit(None).cast("string")), model, ["doc_id"],
                               host_col="source")
    # Writing the few rejected ids tells the planner their size, so they are only broadcast if small.
    rejected = written(found.where((F.col("confidence") < LEAST_CONFIDENCE) & F.col("doc_id").isNotNull())
                       .select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep one row: the one with the smallest id, the first of several.

    Rows without an id take part, and stay only if no row of their group has one.
    """
    # Written numbers tell rows apart that are equal in id and text, and stay the same however often they are read.
    numbered = written(docs.select(F.monotonically_increasing_id().alias("__row"), F.struct(*docs.columns).alias("__doc")),
                       "numbered-documents")
    found = near_duplicates(numbered.select("__row", F.col("__doc.text").alias("text")), shingle=3, radius=3, id_col="__row")
    ids = numbered.select("__row", F.col("__doc.doc_id").alias("doc_id"))
    kept = found.join(ids, "__row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"].alias("__row"))
    dropped = written(ids.select("__row").join(kept, "__row", "left_anti"), "near-duplicates")
    return numbered.join(dropped, "__row", "left_anti").select("__doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that recur anywhere; characters cut in half go with them."""
    @F.arrow_udf("string")
    def text(kept: pa.Array) -> pa.Array:
        return pa.array((k.as_py().decode("utf-8", "ignore") for k in kept), pa.string())

    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = remove_repeats(docs.withColumn("__others", F.struct(*others)), length=200, carry=["__others"])
    # The other columns stay in one struct until the end, so their names can't clash with the operator's.
    return (kept.select("doc_id", text("kept").alias("text"), "__others")
            .select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "__others.*").select(docs.columns))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until sources stand in their target proportions, in random order."""
    return mix_sources(docs, SOURCE_WEIGHTS, REST_WEIGHT, copy_col=None).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all documents out in training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixture", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; each stage's result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
