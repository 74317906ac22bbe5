"""Chat formatting from event logs.

A chat service logs what happens, not the final messages: a message is streamed in deltas,
edited, or generated again.  The log is partitioned by conversation and message and sorted
by sequence number; what follows the last restart of a message is its final text.  Messages
are then rendered with a template that marks turns:

    <|turn|>role<|text|>text<|end|>

Inside roles and texts a backslash becomes two and ``<|`` becomes ``<\\|``.  So no text can
contain a mark, and reading the output gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: ``delta`` adds to a message, ``edit`` replaces it, ``regenerate`` starts it again with its text.
RESTARTS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into one row per message: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has the columns ``conv_id``, ``message`` (orders the messages of a
    conversation), ``seq``, ``kind``, ``role`` and ``text``.  Null texts count as empty, and
    the role is that of the message's first event that has one, else empty.  Events with
    equal ``seq`` are taken by kind, then text, so repeated runs agree.  Null conversation
    or message ids are values like any other.
    """
    event = F.struct(
        F.col("seq").alias("seq"), F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), F.col("role").alias("role")
    )
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    restarts = F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESTARTS), i + 1).otherwise(F.lit(1)))
    live = F.slice("log", F.array_max(restarts), F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return log.select(
        "conv_id", "message", F.coalesce(F.get(roles, 0), F.lit("")).alias("role"), F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text")
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """Render each conversation: ``conv_id`` and ``formatted``.

    A conversation is one training example and therefore one row; its messages are
    gathered by one task, as the output row requires.
    """
    turn = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT), escape(F.coalesce("text", F.lit(""))), F.lit(END))
    turns = F.array_sort(F.collect_list(F.struct(F.col("message"), turn.alias("turn"))))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text) as they were logged."""
    marked = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    parts = F.transform(marked, lambda t: F.split(F.substring(t, len(TURN) + 1, F.length(t)), r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def loss_spans(formatted: Column, learned: str = "assistant") -> Column:
    """Loss mask: (start, end) in code points of the escaped texts of ``learned`` turns."""
    pieces = F.transform(
        F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != ""),
        lambda t: F.struct(F.length(t).alias("size"), F.instr(t, TEXT).alias("mark"), t.startswith(TURN + learned + TEXT).alias("learn")),
    )
    span = "array<struct<start:int,end:int>>"

    def step(state: Column, p: Column) -> Column:
        end = state["at"] + p["size"]
        own = F.struct((state["at"] + p["mark"] + len(TEXT) - 1).alias("start"), end.alias("end"))
        spans = F.when(p["learn"], F.concat(state["spans"], F.array(own))).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.cast(span).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")), step, lambda s: s["spans"])


def chat_digests(events: DataFrame) -> DataFrame:
    """Format logged conversations, read the output back, and describe what it holds.

    ``turns_sha256`` digests role and text of every turn, each followed by a line feed;
    ``loss_chars`` and ``loss_sha256`` are the length and digest of all text under the loss
    mask, escapes undone.
    """
    read = format_conversations(final_messages(events)).withColumns({"turns": read_turns(F.col("formatted")), "mask": loss_spans(F.col("formatted"))})
    learned = F.array_join(
        F.transform("mask", lambda m: unescape(F.substring(F.col("formatted"), m["start"] + 1, m["end"] - m["start"]))), ""
    )
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
