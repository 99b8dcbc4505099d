"""Language identification by fusing evidence in Bayes' manner.

A text's character trigrams give a likelihood per language.  The language its
markup declares, the suffix of its address and the languages of its host then
shift the balance.  How far each is to be trusted is learnt from the corpus by
grouped aggregation of the text-only posteriors: declarations that often
contradict their texts weigh little, and a host's prior is smoothed towards its
domain and the whole corpus, so rare hosts borrow from their kin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.sources.state import ensure_checkpoint_dir

# Trigrams of bytes are hashed into this many bins; letters of ASCII compare in lower case, other ASCII as spaces.
BINS = 1 << 16
FOLDED = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# Neighbouring trigrams repeat each other's evidence: a long text weighs as much as this many independent ones.
INDEPENDENT = 100
# Records that a parent's prior weighs as much as, and pseudo-records of every value of an attribute.
PARENT_RECORDS, PSEUDO_RECORDS = 10.0, 1.0


def trigrams(text: str | None) -> np.ndarray:
    """Bin of every trigram that holds more than spaces and ASCII punctuation."""
    data = np.frombuffer((text or "").encode("utf-8").translate(FOLDED), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (code[code != 0x202020] * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class TextModel:
    """Log-probability of every trigram bin (rows) in every language (columns)."""

    languages: list[str]
    weights: np.ndarray

    def likelihoods(self, text: str | None) -> list[float]:
        """Log-likelihood per language, up to a common constant; all 0 for a text without letters."""
        found = trigrams(text)
        if not len(found):
            return [0.0] * len(self.languages)
        total = np.zeros(len(self.languages))
        for at in range(0, len(found), 1 << 16):
            total += self.weights[found[at:at + (1 << 16)]].sum(0, dtype=np.float64)
        total *= INDEPENDENT / (INDEPENDENT + len(found))
        return (total - total.max()).tolist()


def fit_text_model(labelled: DataFrame, *, most: int = 5_000, text_col: str = "text", lang_col: str = "lang",
                   id_col: str = "doc_id", seed: int = 3) -> TextModel:
    """Trigram model from at most about ``most`` labelled texts of each language, drawn by hash.

    Rows without a language are ignored.  Every language whose texts hold letters gets a column, however rare it is.
    """
    order = F.pmod(F.xxhash64(F.lit(seed), id_col, F.xxhash64(text_col)), F.lit(1 << 40))
    named = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"),
                                                               F.col(text_col).alias("text"), order.alias("order"))
    sizes = named.groupBy("lang").agg(F.count("*").alias("n"), F.min("order").alias("first")).collect()
    if not sizes:
        return TextModel([], np.empty((BINS, 0), np.float32))
    # The first text of a language is always drawn.
    last = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, max(r.first, (most << 40) // r.n))])
    drawn = named.where(F.col("order") <= F.element_at(last, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                own = bins.setdefault(lang.as_py(), np.zeros(BINS, np.int64))
                own += np.bincount(trigrams(text.as_py()), minlength=BINS)
        for lang, own in bins.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()),
                                              "bin": pa.array(used, pa.int32()), "n": pa.array(own[used])})

    counts = (drawn.select("lang", "text")
              .mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
              .toArrow())
    languages = sorted(counts["lang"].unique().to_pylist())
    column = pc.index_in(counts["lang"], pa.array(languages, counts["lang"].type)).to_numpy()
    weights = np.full((BINS, len(languages)), 0.5)
    weights[counts["bin"].to_numpy(), column] += counts["n"].to_numpy()
    return TextModel(languages, np.log(weights / weights.sum(0)).astype(np.float32))


def address_parts(host: Column) -> tuple[Column, Column]:
    """The domain (last two labels) and suffix (last label) of a host; null where the host has fewer labels."""
    labels = F.split(host, r"\.")
    return (F.when(F.size(labels) > 1, F.array_join(F.slice(labels, -2, 2), ".")),
            F.when(F.size(labels) > 1, F.element_at(labels, -1)))


def identify_languages(records: DataFrame, model: TextModel, keys: list[str], *, text_col: str = "text",
                       declared_col: str = "declared", host_col: str = "host") -> DataFrame:
    """The most probable language of every record: ``keys``, lang, confidence, text_lang.

    ``declared_col`` holds the language that the markup states and ``host_col`` the host or source; null
    means that this evidence is absent.  ``confidence`` is the posterior probability of ``lang``;
    ``text_lang`` is what the text alone suggests.  Both languages are null, and the confidence 0, for a
    text without letters or a model without languages.  Repeated rows are judged alike.
    """
    n = len(model.languages)
    if not n:
        nothing = F.lit(None).cast("string")
        return records.select(*keys, nothing.alias("lang"), F.lit(0.0).alias("confidence"), nothing.alias("text_lang"))
    ensure_checkpoint_dir(records.sparkSession)
    shared = records.sparkSession.sparkContext.broadcast(model)     # BINS numbers per language

    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.likelihoods(t.as_py()) for t in texts), pa.list_(pa.float64()))

    domain, suffix = address_parts(F.col("host"))
    scored = (records.select(*keys, F.lower(declared_col).alias("declared"), F.col(host_col).alias("host"),
                             F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
                             likelihoods(F.col(text_col)).alias("text"))
              .withColumns({"domain": domain, "suffix": suffix})
              .withColumn("odds", F.transform("text", lambda x: F.exp(x))).withColumn(
                  "sure", F.transform("odds", lambda x: x / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)))
              .drop("odds").checkpoint())
    sums = [F.sum(F.get("sure", F.lit(i))) for i in range(n)]

    def group(by: str) -> DataFrame:
        """Expected records per language of every value of an attribute."""
        return scored.where(F.col(by).isNotNull()).groupBy(by).agg(F.array(*sums).alias(f"{by}_sums"))

    every = [x or 0.0 for x in scored.agg(*sums).first()]
    prior = F.lit([(x + 1) / (sum(every) + n) for x in every])

    def smoothed(sums: str, parent: Column) -> Column:
        """Shares per language of a group without the record itself, drawn towards the parent's."""
        others = F.zip_with(F.coalesce(sums, F.lit([0.0] * n)), "sure",
                            lambda a, b: F.when(F.col(sums).isNull(), 0.0).otherwise(F.greatest(a - b, F.lit(0.0))))
        size = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(others, parent, lambda a, p: (a + PARENT_RECORDS * p) / (size + PARENT_RECORDS))

    def likelihood(sums: str) -> Column:
        """Log-probability of the record's own value in every language, without the record itself."""
        total = F.lit([x + PSEUDO_RECORDS * n for x in every])
        own = F.zip_with(F.zip_with(sums, "sure", lambda a, b: F.greatest(a - b, F.lit(0.0)) + PSEUDO_RECORDS), total,
                         lambda a, t: F.ln(a / t))
        return F.coalesce(own, F.lit([0.0] * n))

    joined = scored
    for by in ("host", "domain", "declared", "suffix"):
        joined = joined.join(group(by), by, "left")
    fused = joined.withColumn("domain_prior", smoothed("domain_sums", prior)).withColumn(
        "prior", smoothed("host_sums", F.col("domain_prior")))
    log_posterior = F.transform("prior", lambda x: F.ln(x))
    for evidence in (F.col("text"), likelihood("declared_sums"), likelihood("suffix_sums")):
        log_posterior = F.zip_with(log_posterior, evidence, lambda a, b: a + b)
    names = F.lit(model.languages)
    best = F.array_max("posterior")
    return fused.withColumn("posterior", log_posterior).select(
        *keys,
        F.when(F.col("lettered"), F.get(names, F.array_position("posterior", best).cast("int") - 1)).alias("lang"),
        F.when(F.col("lettered"), 1 / F.aggregate(F.transform("posterior", lambda x: F.exp(x - best)), F.lit(0.0),
                                         lambda a, b: a + b)).otherwise(0.0).alias("confidence"),
        F.when(F.col("lettered"), F.get(names, F.array_position("text", F.array_max("text")).cast("int") - 1))
        .alias("text_lang"))
