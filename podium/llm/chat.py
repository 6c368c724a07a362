"""Chat formatting with Spark expressions only.

A conversation becomes one text.  ``<turn ROLE>`` opens a turn and ``</turn>``
closes it; texts of one role that follow each other share a turn and are parted
by ``<part>``.  ``&``, ``<`` and ``>`` inside roles and texts are written
``&amp;``, ``&lt;`` and ``&gt;``, so no text can forge a mark and every text can
be read back.  The loss mask lists the spans of assistant texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read.
    Turns are ordered by ``turn`` (null first), then role and text, and repeated
    rows are kept.  Null roles and texts count as empty; rows with a null
    ``conv_id`` form one conversation.  ``loss_spans`` gives the start (from 0)
    and length, in code points of ``formatted``, of each assistant text.
    """
    text_of = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    row = F.struct(
        F.col("turn"), escaped(text_of("role")).alias("role"), escaped(text_of("text")).alias("text")
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        opening = F.concat(F.lit("<turn "), turn["role"], F.lit(">"))
        mark = (
            F.when(before.isNull(), opening)
            .when(before == turn["role"], F.lit("<part>"))
            .otherwise(F.concat(F.lit("</turn>\n"), opening))
        )
        return F.struct(mark.alias("mark"), turn["text"].alias("text"), (turn["role"] == LEARNED_ROLE).alias("learned"))

    def add_span(state: Column, one: Column) -> Column:
        start = state["end"] + F.char_length(one["mark"])
        length = F.char_length(one["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length).alias("end"),
            F.when(one["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.struct(
        F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )
    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "")
    return pieces.select(
        "conv_id",
        F.concat(joined, F.lit("</turn>\n")).alias("formatted"),
        F.aggregate("pieces", none, add_span)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) rows that a formatted conversation was made of."""
    blocks = F.filter(F.split(formatted, "</turn>\n"), lambda b: b != "")

    def parts(block: Column) -> Column:
        role = F.regexp_extract(block, r"^<turn ([^>]*)>", 1)
        body = F.regexp_replace(block, r"^<turn [^>]*>", "")
        return F.transform(
            F.split(body, "<part>"), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, parts))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their text and mask.

    ``turns_sha256`` digests role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the mask.
    """
    learned = F.array_join(
        F.transform(
            "loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
        ),
        "",
    )
    read = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
