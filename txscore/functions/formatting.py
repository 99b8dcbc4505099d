"""Response text of the scoring endpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txscore import config
from txscore.functions.columns import round_half_even


def percent_text(probability: Column) -> Column:
    """'% X' with X the probability in percent, rounded half to even at 2 decimals.

    X prints as the shortest decimal that reads back as the same double, with at
    least one digit after the point: 0 -> '% 0.0', 0.98766 -> '% 98.77'.
    """
    x = round_half_even(probability.cast("double") * F.lit(100.0), 2)
    return F.concat(F.lit("% "), x.cast("string"))


def response_json(text: Column) -> Column:
    """The endpoint's JSON object ``{"Probability of fraud": text}``."""
    return F.to_json(F.struct(text.alias(config.RESPONSE_KEY)))
