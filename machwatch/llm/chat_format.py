"""Chat transcripts from event logs, rendered for training.

A conversation is logged as events: a message is posted, text is streamed to it
in deltas, it is edited or generated anew. The log is folded into the final
messages, which a template renders with turn markers and a loss mask.

Everything is built-in Spark SQL. Messages are folded before conversations are
gathered, so only final texts meet in a conversation's one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that a model may read as control tokens: the template's own and those
#: of other common chat templates. Inside texts they are escaped.
CONTROL = [TURN, BODY, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
#: Kinds of events that set a message's text; a delta adds to it.
RESETS = ("message", "edit", "regenerate")

_TAILS = "|".join(re.escape(c[1:]).replace("/", r"\/") for c in CONTROL)


def escape(text: Column) -> Column:
    """Break control strings by a backslash after their first character. One
    that already has n backslashes there gets n + 1, so it is reversible."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into ``conv_id``, ``message``, ``role``, ``text``.

    Events have ``conv_id``; ``message``, the number of a message in its
    conversation; ``seq``, their order; ``kind`` (message, delta, edit or
    regenerate), ``role`` and ``text``. A message's text is that of its last
    message, edit or regenerate event and all deltas after it; its role is the
    last one given. Null texts and roles are empty. Deltas without any such
    event add up from the first. Events that share a ``seq`` are ordered by kind,
    role and text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    gathered = (events.groupBy("conv_id", "message")
                .agg(F.sort_array(F.collect_list(event)).alias("events"))
                .withColumn("reset", F.size("events") - F.coalesce(F.nullif(F.array_position(
                    F.transform(F.reverse("events"), lambda e: e["kind"].isin(*RESETS)), True), F.lit(0)),
                    F.size("events"))))
    lasting = F.slice("events", F.col("reset") + 1, F.size("events"))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return gathered.select("conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                           F.array_join(F.transform(lasting, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns`` and ``segments``.

    The formatted conversation is the segments' ``text`` joined; ``loss`` marks
    the segments to learn from, which are exactly the texts of one role.
    """
    turn = F.struct("message", F.struct("role", "text").alias("turn"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: t["turn"])

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        return F.array(segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
                       segment(escape(t["text"]), t["role"] == learn_from),
                       segment(F.lit(END), F.lit(False)))

    return (messages.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.flatten(F.transform("turns", segments)).alias("segments")))


def format_chats(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Fold an event log and render it: see ``final_messages`` and ``render``.
    An empty log gives no rows; a null ``conv_id`` is a conversation too."""
    return render(final_messages(events), learn_from)


def formatted(segments: Column | str) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(text: Column | str) -> Column:
    """Read the turns (``role``, ``text``) back from a formatted conversation."""
    parts = F.split(text, re.escape(END), -1)
    bodies = F.transform(F.slice(parts, 1, F.size(parts) - 1),
                         lambda p: F.split(F.substring(p, F.lit(len(TURN) + 1), F.length(p)), re.escape(BODY), 2))
    return F.transform(bodies, lambda b: F.struct(unescape(b[0]).alias("role"), unescape(b[1]).alias("text")))


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def digests(chats: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations finds: digests of the turns
    and of the learned text, and sizes in characters."""
    read = chats.select("conv_id", formatted("segments").alias("formatted"),
                        learned_text("segments").alias("learned"))
    read = read.select("*", parse_turns("formatted").alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.char_length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("bigint").alias("formatted_chars"))
