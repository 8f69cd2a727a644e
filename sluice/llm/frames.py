"""Small helpers for frames whose columns are not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import materialize

__all__ = ["WORD", "free_name", "materialize"]

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
