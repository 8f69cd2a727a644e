"""Conversations as training text, with a loss mask.

A turn is rendered as ``<s>[INST] role [/INST]text</s>``.  What a turn says may
itself hold these control strings.  So every rendered turn is parsed again,
by the rules that a reader of the text would use, and compared with its
source; where they differ, a backslash is put inside the control strings of
the role and text, which the parser takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST]", "</s>"
CONTROL = r"</?s>|\[/?INST\]"
#: A control string after any number of backslashes, and one after at least one.
ESCAPABLE = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """One more backslash in everything that looks like a control string."""
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text).

    Where the text breaks the grammar, the turn has null for role and text."""

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r" \[/INST\]", 2)
        role, text = F.substr(parts[0], F.lit(len(OPEN) + 1)), parts[1]
        good = piece.startswith(OPEN) & (F.size(parts) == 2) & ~role.rlike(CONTROL) & ~text.rlike(CONTROL)
        return F.struct(F.when(good, unescape(role)).alias("role"), F.when(good, unescape(text)).alias("text"))

    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - (F.element_at(pieces, -1) == "").cast("int")), turn)


def format_conversations(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``conv``, ``formatted``, ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``:
    true for what turns of role ``learn`` say.  Turns go by ``turn``, null
    first; equal numbers by role and text, so repeated rows stay repeated.  A
    null role or text counts as empty, and a conversation is as long as its
    turns: nothing is cut.  Rendering and parsing work turn by turn; only the
    finished pieces of one conversation meet."""
    source_role, source_text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    same = parse(render(source_role, source_text)) == F.array(F.struct(source_role.alias("role"), source_text.alias("text")))
    rendered = turns.select(
        F.col(conv).alias("conv"),
        F.struct(
            F.col(turn).alias("turn"),
            F.when(same, source_role).otherwise(escape(source_role)).alias("role"),
            F.when(same, source_text).otherwise(escape(source_text)).alias("text"),
            (source_role == learn).alias("loss"),
        ).alias("said"),
    )

    def pieces(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(OPEN), t.role, F.lit(MIDDLE)), F.lit(False)),
            piece(t.text, t.loss),
            piece(F.lit(CLOSE), F.lit(False)),
        )

    whole = rendered.groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select("conv", F.flatten(F.transform("said", pieces)).alias("segments"))
    joined = F.array_join(F.transform("segments", lambda s: s.text), "")
    return whole.select(F.col("conv").alias(conv), joined.alias("formatted"), "segments")


def conversation_digests(formatted: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Sizes and digests of what :func:`format_conversations` wrote, read back from it."""
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learnt = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    return (
        formatted.withColumn("turns", parse(F.col("formatted")))
        .withColumn("learnt", F.array_join(learnt, ""))
        .select(
            conv,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.char_length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
