"""Reading routed outputs: scored readings serialised as JSON text.

A routed value holds the reading fields, ``prediction`` and, for MLlib
models, ``features``, ``rawPrediction`` and ``probability`` vectors whose
``values[1]`` is the attack probability.  A label written as the string
"NaN" or left out is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.codec import parse_once
from sluice.schema import READING_FIELDS, SCORED_JSON


def parse_outputs(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse each output value.  Adds the reading fields, ``prediction`` and
    ``p`` (the attack probability, null without a probability vector) and
    ``has_probability``."""
    keep = keep if keep is not None else [c for c in df.columns if c != value]
    parsed = F.col("_scored")
    prob = parsed["probability"]
    return parse_once(df, F.col(value), SCORED_JSON, "_scored").select(
        *[F.col(c) for c in keep],
        *[parsed[c].alias(c) for c in READING_FIELDS],
        parsed["prediction"].alias("prediction"),
        prob.isNotNull().alias("has_probability"),
        F.get(prob["values"], 1).alias("p"),
    )


def known(col: Column) -> Column:
    """A number that is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def binary_label(col: Column) -> Column:
    """True for a label of exactly 0.0 or 1.0."""
    return F.coalesce(col.isin(0.0, 1.0), F.lit(False))


def probability_rows(outputs: DataFrame) -> DataFrame:
    """Outputs usable for probability metrics: a probability vector, label
    0.0 or 1.0 and a non-NaN attack probability."""
    return outputs.where(F.col("has_probability") & binary_label(F.col("label")) & known(F.col("p")))
