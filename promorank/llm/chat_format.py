"""Chat transcripts rendered for training, with a loss flag on every segment.

A ``ChatTemplate`` declares the marks around a turn, the roles whose text is
learned, and which role may follow which. The roles act as the states of a
finite automaton: a turn is legal when its role may follow the role before it.

Strings that have a meaning to the template or to common chat models are broken
up by a backslash inside a text, so a text can never open or close a turn. The
change is undone exactly when the rendered text is read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promorank.llm.corpus import whole_text


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, control strings, learned roles and legal successions of a chat format.

    A turn reads ``role_open role role_close text turn_close``. The succession of
    the empty role names the roles that may begin a conversation.
    """

    role_open: str = "<|"
    role_close: str = "|>\n"
    turn_close: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def control_patterns(self) -> list[tuple[str, str]]:
        """Per first character of the control strings, a pattern of what may come after it."""
        firsts = dict.fromkeys(c[0] for c in self.controls)
        return [(re.escape(a), "|".join(re.escape(c[1:]) for c in self.controls if c[0] == a)) for a in firsts]


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put one more backslash after the first character of every control string.

    Strings that already look escaped get one as well, which keeps the change reversible.
    """
    for first, rest in template.control_patterns():
        text = F.regexp_replace(text, rf"({first}\\*)(?={rest})", r"$1\\")
    return text


def unescape(text: Column, template: ChatTemplate) -> Column:
    """The exact inverse of ``escape``."""
    for first, rest in reversed(template.control_patterns()):
        text = F.regexp_replace(text, rf"({first}\\*)\\(?={rest})", "$1")
    return text


def chat_segments(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id``, ``place``, ``role``, ``legal`` and ``segments``.

    ``segments`` holds (text, loss) pairs whose texts, joined in order, are the
    rendered turn. ``place`` counts the turns of a conversation from 1 in the order
    of ``turn``; equal turns follow by role and text, null turns come first. Null
    texts and roles are empty. A turn with an unknown role, or one that may not
    follow the turn before it, is rendered too and marked as not legal. An empty
    table gives no rows, and further columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", whole_text("role").alias("role"), whole_text("text").alias("text"))
    pairs = [F.struct(F.lit(a).alias("before"), F.lit(b).alias("role"))
             for a, after in template.follows.items() for b in after]
    legal = F.array_contains(F.array(*pairs), F.struct(
        F.coalesce(F.lag("role").over(order), F.lit("")).alias("before"), F.col("role")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    opening = F.concat(F.lit(template.role_open), escape(F.col("role"), template), F.lit(template.role_close))
    return rows.select(
        "conv_id", F.row_number().over(order).alias("place"), "role", legal.alias("legal"),
        F.array(segment(opening, F.lit(False)),
                segment(escape(F.col("text"), template), F.col("role").isin(*template.loss_roles)),
                segment(F.lit(template.turn_close), F.lit(False))).alias("segments"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid``, ``formatted`` and its ``segments``.

    ``valid`` tells whether all turns are legal. A conversation is one training
    example and has to fit in a row.
    """
    by_turn = F.array_sort(F.collect_list(F.struct("place", "segments")))
    rows = (chat_segments(turns, template).groupBy("conv_id")
            .agg(F.bool_and("legal").alias("valid"), by_turn.alias("turns"))
            .select("conv_id", "valid", F.flatten(F.col("turns.segments")).alias("segments")))
    return rows.select("conv_id", "valid", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) pairs that a rendered conversation was made from."""
    pieces = F.split(formatted, re.escape(template.turn_close))
    close = template.role_close

    def turn(piece: Column) -> Column:
        opening = F.substring_index(piece, close, 1)
        role = F.substring(opening, F.lit(len(template.role_open) + 1), F.length(opening))
        text = F.substring(piece, F.length(opening) + F.lit(len(close) + 1), F.length(piece))
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The original text of all segments under the loss flag, in order, nothing between."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"], template)), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back and digest what was read.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (role and
    text of each turn, a line break after either), ``loss_chars`` and
    ``loss_sha256`` of the learned text, ``formatted_chars`` and ``valid``.
    """
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_conversations(turns, template)
            .select("conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("read"),
                    learned_text(F.col("segments"), template).alias("learned"))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    digest(F.array_join(lines, "")).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
