"""Feature preparation: selection, vector packing, missing values, scaling.

Two paths treat missing values differently, and both are kept:

* the MLlib path packs features with ``VectorAssembler`` semantics, where a
  null becomes NaN;
* the network path replaces a null by raw ``0.0`` *before* scaling and leaves
  NaN alone (``fillna`` would also replace NaN, so it is not used).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.schema import FEATURES, LABEL

# Added to the deviation when scaling network inputs, as the scorer expects.
SCALE_EPSILON = 1e-7


def select_features(df: DataFrame, label: str = LABEL, keep: tuple[str, ...] = ()) -> list[str]:
    """Feature columns of ``df``: every column but the label and ``keep``, in schema order."""
    return [c for c in df.columns if c != label and c not in keep]


def nan_if_null(col: Column) -> Column:
    return F.coalesce(col.cast("double"), F.lit(float("nan")))


def feature_array(features: list[str] | None = None) -> Column:
    """The features as ``array<double>``, null entries as NaN."""
    return F.array(*[nan_if_null(F.col(c)) for c in (features or FEATURES)])


def assemble_features(df: DataFrame, features: list[str] | None = None, output: str = "features") -> DataFrame:
    """Append an MLlib vector of the features (null as NaN), like
    ``VectorAssembler(handleInvalid="keep")``, but as one JVM expression."""
    from pyspark.ml.functions import array_to_vector

    return df.withColumn(output, array_to_vector(feature_array(features)))


def fill_missing(df: DataFrame, features: list[str] | None = None, value: float = 0.0) -> DataFrame:
    """Replace null features by ``value``; NaN stays NaN."""
    features = features or FEATURES
    return df.select(
        *[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in features else F.col(c) for c in df.columns]
    )


def complete_reading(features: list[str] | None = None, label: str = LABEL) -> Column:
    """True when the label is 0.0 or 1.0 and every feature is a number (not null, not NaN).
    These are the rows a model may be fitted or evaluated on."""
    cond = F.col(label).isin(0.0, 1.0) & ~F.isnan(F.col(label))
    for c in features or FEATURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return F.coalesce(cond, F.lit(False))


def standardized_columns(
    stats: list[tuple[float, float]], features: list[str] | None = None, eps: float = SCALE_EPSILON
) -> list[Column]:
    """Network inputs ``float32((x - mean) / (std + eps))`` with null as raw 0.0.

    ``stats`` holds one (mean, std) pair per feature, in feature order.  They
    are small constants, so they become literals and the arithmetic is
    constant-folded and code-generated."""
    features = features or FEATURES
    if len(stats) != len(features):
        raise ValueError(f"scaler has {len(stats)} positions, the network needs {len(features)}")
    out = []
    for c, (mean, std) in zip(features, stats):
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        out.append(((x - F.lit(float(mean))) / (F.lit(float(std)) + F.lit(eps))).cast("float"))
    return out


def standardize(
    df: DataFrame,
    stats: list[tuple[float, float]],
    features: list[str] | None = None,
    output: str = "z",
    eps: float = SCALE_EPSILON,
) -> DataFrame:
    """Append ``output``: the scaled features as ``array<float>``."""
    return df.withColumn(output, F.array(*standardized_columns(stats, features, eps)))
