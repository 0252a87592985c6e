"""Chat formatting: conversations as marked-up training text with a loss mask.

The template wraps each speaker block as ``<|im_start|>role`` newline ``text<|im_end|>`` newline.
Adjacent turns of one role share a block and are parted by ``<|im_sep|>``.  A text may itself
contain control strings, so every ``<``, run of backslashes, ``|`` in a text gains one backslash
after the ``<``.  Unescaped, ``<|`` then occurs in control strings only, and removing one
backslash restores each text exactly.

Everything is an expression over one sorted array of turns per conversation.  A turn looks at
its neighbours in that array to know whether it opens or closes a block, so the work is linear
in the conversation's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on a line of their own: a percent sign and a newline are percent-coded."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``segments`` (array of ``text``, ``loss``) cuts ``formatted`` into pieces in order; ``loss``
    is true exactly for the escaped texts of ``trained_role``.  Turns are ordered by ``turn``,
    ties by role and text; repeated rows are kept.  NULL roles and texts count as empty, a NULL
    ``turn`` sorts first, and rows with a NULL ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", _escape_role(role).alias("role"), escape(text).alias("text"),
        (role == trained_role).alias("loss")))).alias("_turns"))
    # ``get`` gives NULL outside the array, so the first turn opens a block and the last closes one.
    segments = F.expr(f"""
        flatten(transform(_turns, (t, i) -> array(
            struct(if(get(_turns, i - 1).role <=> t.role, '{SEPARATOR}',
                      concat('{START}', t.role, '\\n')) AS text, false AS loss),
            struct(t.text AS text, t.loss AS loss),
            struct(if(get(_turns, i + 1).role <=> t.role, '', '{END}\\n') AS text, false AS loss))))""")
    return (chats.withColumn("segments", segments)
            .select("conv_id", F.concat_ws("", "segments.text").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: array of (role, text), both unescaped."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(F.regexp_replace(b, r"\A[^\n]*\n", ""), r"<\|im_end\|>\n\z", ""), r"<\|im_sep\|>"),
        lambda part: F.struct(_unescape_role(F.regexp_extract(b, r"\A([^\n]*)\n", 1)).alias("role"),
                              unescape(part).alias("text")))))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the pieces."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))
