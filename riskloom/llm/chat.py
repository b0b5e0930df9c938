"""Conversations as training text with a loss mask, proven by reading them back.

A turn is written as::

    <|turn|>role
    text
    <|end|>

and a parser finds the turns again. Where the parser does not return exactly the source, for
a text that holds a marker, every marker inside the conversation's texts gets a backslash in
front, as does one that already has some; the parser takes one away. The result is parsed once
more, and a conversation that still differs stops the job.

Defined results: NULL texts and roles count as empty; turns with the same number follow each
other by role and text; turns without a number come first; repeated rows are repeated turns;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>"
MARKER = r"<\|(?:turn|end)\|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*{MARKER})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{MARKER})", "$1")


def _render(turns: Column, write: bool) -> Column:
    """The text of ``turns``; roles are percent-encoded, so they never hold a line feed or marker."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit(START), F.url_encode(turn["role"]), F.lit("\n"), escape(turn["text"]) if write else turn["text"],
        F.lit(f"\n{END}\n"))), "")


def _pieces(formatted: Column) -> Column:
    """What follows each turn marker, up to the next."""
    return F.filter(F.split(formatted, r"(?<!\\)<\|turn\|>"), lambda _, place: place > 0)


def parse(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, f"\n{END}", 1)
        role = F.substring_index(body, "\n", 1)
        return F.struct(F.try_url_decode(role).alias("role"),
                        unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(_pieces(formatted), turn)


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conversation, formatted, loss) of every conversation.

    ``loss`` has an entry for each turn: where its text under the loss mask starts within the
    turn, after the turn marker, and how many characters it has (0 for all but the assistant).
    """
    ordered = turns.groupBy(F.col(conversation_col).alias("conversation")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")))).alias("turns"))
    source = ordered.select("conversation", F.transform(
        "turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text"))).alias("turns"))
    plain = source.withColumn("formatted", _render(F.col("turns"), False))
    written = plain.withColumn("formatted", F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted"))
                               .otherwise(_render(F.col("turns"), True)))
    proven = F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not survive formatting: "),
                               F.coalesce(F.col("conversation").cast("string"), F.lit("NULL")))))
    return written.select("conversation", proven.alias("formatted")).withColumn("loss", F.transform(
        _pieces(F.col("formatted")), _loss))


def _loss(piece: Column) -> Column:
    role = F.substring_index(piece, "\n", 1)
    body = F.length(F.substring_index(piece, f"\n{END}", 1))
    return F.struct((F.length(role) + 1).alias("start"),
                    F.when(role == LOSS_ROLE, body - F.length(role) - 1).otherwise(0).alias("length"))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.arrays_zip(_pieces(formatted).alias("piece"), loss.alias("span")), lambda turn:
                        unescape(F.substring(turn["piece"], turn["span"]["start"] + 1, turn["span"]["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted text gives back: turns and loss text."""
    formatted = format_conversations(turns)
    read = formatted.select("conversation", "formatted", parse(F.col("formatted")).alias("turns"),
                            loss_text(F.col("formatted"), F.col("loss")).alias("learned"))
    content = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(content, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
