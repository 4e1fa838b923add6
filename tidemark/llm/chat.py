"""Chat transcripts from event logs: fold events into messages, then render them.

A conversation is stored as events: streamed pieces of a message (``delta``),
later replacements of its text (``edit``) and restarts (``regenerate``). Folding
yields the final messages; rendering writes them in one template and says which
characters a model is trained on. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``<s>role[INST]text[/INST]</s>`` and a line break make one turn.
TURN_START, TEXT_START, TEXT_END = "<s>", "[INST]", "[/INST]</s>\n"

_CONTROL = r"(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """Puts a backslash into every control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape` exactly."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conversation, message, role, text)`` of an event log.

    ``events`` has ``conversation``, ``message`` (orders the messages of a
    conversation), ``seq`` (orders a message's events), ``kind``, ``role`` and
    ``text``. An ``edit`` or ``regenerate`` replaces what came before it by its
    own text; any other kind, null included, appends. An event delivered twice
    counts once, null text is empty, and the first role that is not null holds.
    """
    steps = F.array_sort(F.collect_list(F.struct("seq", "kind", "text", "role")))
    folded = events.groupBy("conversation", "message").agg(steps.alias("sorted"))
    # Sorted, copies of an event stand next to each other.
    first = F.filter("sorted", lambda e, i: (i == 0) | ~e.eqNullSafe(F.get(F.col("sorted"), i - 1)))
    folded = folded.withColumn("steps", first)
    restart = F.array_max(F.transform("steps", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(0)))
    folded = folded.withColumn("restart", restart)
    live = F.slice("steps", F.col("restart") + 1, F.size("steps"))
    return folded.select(
        "conversation", "message",
        F.get(F.filter(F.transform("steps", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0)).alias("role"),
        F.array_join(F.transform(live, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conversation, segments, formatted)``: the transcript and its loss mask.

    ``segments`` cuts ``formatted`` into pieces ``(text, loss)``; ``loss`` is
    true for the texts of ``trained_role``. A null role is written as empty. A
    transcript is one string, so Spark's limit of 2 GB a value holds for it.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))

    def pieces(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(TURN_START), escape(F.coalesce(turn["role"], F.lit(""))), F.lit(TEXT_START)).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(escape(F.coalesce(turn["text"], F.lit(""))).alias("text"),
                     F.coalesce(turn["role"] == trained_role, F.lit(False)).alias("loss")),
            F.struct(F.lit(TEXT_END).alias("text"), F.lit(False).alias("loss")))

    return (messages.groupBy("conversation").agg(turns.alias("turns"))
            .select("conversation", F.flatten(F.transform("turns", pieces)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def parse(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` of a rendered transcript."""
    turns = F.filter(F.split(formatted, r"\[/INST\]</s>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substr(F.element_at(F.split(t, r"\[INST\]"), 1), F.lit(len(TURN_START) + 1))).alias("role"),
        unescape(F.element_at(F.split(t, r"\[INST\]"), 2)).alias("text")))


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Stored turns ``(conv_id, turn, role, text)`` as a log of whole messages.

    Every row is a message of its own, rows that repeat included. Rows of one
    turn are ordered by role and content.
    """
    content = F.xxhash64("role", "text")
    copies = Window.partitionBy("conv_id", "turn", "role", content).orderBy(F.lit(0))
    return turns.select(
        F.col("conv_id").alias("conversation"),
        F.struct("turn", "role", content.alias("content"), F.row_number().over(copies).alias("copy")).alias("message"),
        F.lit(0).alias("seq"), F.lit("delta").alias("kind"), "role", "text")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and describes what is read back from the result.

    One row per ``conv_id``: the number of turns and a digest of their roles and
    texts as parsed from the transcript, length and digest of the unescaped text
    under the loss mask, and the transcript's length, all in code points.
    """
    done = render(fold_events(turns_as_events(turns)))
    read = done.select("conversation", "formatted", parse(F.col("formatted")).alias("turns"),
                       F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
