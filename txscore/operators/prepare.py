"""Preparation of raw transaction lines into numbered, renamed model rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore import config
from txscore.operators.ranking import dense_positions

PREPARED_COLUMNS = ("id", "step", "type", "amount", "nameOrig", "oldBalanceOrig", "newBalanceOrig",
                    "nameDest", "oldBalanceDest", "newBalanceDest", "isFlaggedFraud", "isFraud")


def filter_types(df: DataFrame, kept: Iterable[str] = config.KEPT_TYPES) -> DataFrame:
    """Keep rows whose type equals one of ``kept`` exactly; nulls and variants are dropped.

    A plain IN predicate (a null type is not kept), so Parquet scans get it as
    a pushed filter and skip row groups without those types.
    """
    return df.where(F.col("type").isin(list(kept)))


def assign_ids(df: DataFrame, order_col: str = "row_seq", id_col: str = "id",
               same_rows: DataFrame | None = None) -> DataFrame:
    """``id`` = number of rows with a smaller ``order_col``: 0..n-1 in file order.

    Computed by bucketed exact ranking, not a global window, so no single task
    sees the whole table.  ``same_rows`` may be a cheaper plan with exactly the
    rows of ``df`` to count from.
    """
    return dense_positions(df, order_col, id_col, counts_from=same_rows)


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename the raw balance columns to the model's names; values are untouched.

    Three of the renames only change case, which Spark would resolve either
    way, so the result is checked on the exact names.
    """
    renames = renames or config.BALANCE_RENAMES
    out = df.withColumnsRenamed(renames)
    stale = [c for c in out.columns if c in renames]
    missing = [c for c in renames.values() if c not in out.columns]
    if stale or missing:
        raise ValueError(f"rename failed: still {stale}, missing {missing}")
    return out


def prepare_transactions(raw: DataFrame) -> DataFrame:
    """Kept types, numbered in file order, balances renamed: the prepared rows."""
    kept = filter_types(raw)
    numbered = assign_ids(kept)
    return normalize_columns(numbered).select(*PREPARED_COLUMNS)


def drop_columns(df: DataFrame, columns: Sequence[str] = (config.FLAG,)) -> DataFrame:
    """Drop the listed columns (by default the legacy flag), keeping the label beside the features."""
    return df.drop(*columns)


def keep_features(df: DataFrame, features: Sequence[str] = config.FEATURES,
                  carry: Sequence[str] = ("id", config.LABEL)) -> DataFrame:
    """Project the model inputs in their fixed order between the carried columns.

    A missing input is an error rather than a narrower result.  Carried columns
    that are absent (no label at scoring time) are simply not carried.
    """
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"input columns missing: {missing}")
    head = [c for c in carry[:1] if c in df.columns]
    tail = [c for c in carry[1:] if c in df.columns]
    return df.select(*head, *features, *tail)


def attach_labels(features: DataFrame, labels: DataFrame, key: str = "id",
                  label_col: str = config.LABEL) -> DataFrame:
    """Put labels stored apart back on their feature rows; a row without a label keeps a null."""
    return features.join(labels.select(key, label_col), key, "left")


def union_training(train: DataFrame, landed: DataFrame) -> DataFrame:
    """Base training rows plus every landed row, duplicates and repeated ids kept.

    Each row gets a unique ``row_key``: ``train:<id>`` or
    ``<partition>:<offset>:<position>`` of the message it came in.
    """
    cols = ["id", *config.FEATURES, config.LABEL]
    base = train.select(F.lit("train").alias("origin"),
                        F.concat(F.lit("train:"), F.col("id").cast("string")).alias("row_key"),
                        *cols)
    new = landed.select(F.lit("landed").alias("origin"),
                        F.concat_ws(":", F.col("msg_partition").cast("string"),
                                    F.col("msg_offset").cast("string"),
                                    F.col("position").cast("string")).alias("row_key"),
                        *cols)
    return base.unionByName(new)
