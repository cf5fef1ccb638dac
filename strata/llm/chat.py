"""Chat transcripts rebuilt from event logs and rendered for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts the model learns to write.
LEARNED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Fold a log of chat events into final messages.

    ``events`` has ``conv_id``, ``message_id``, ``seq`` (order in the
    conversation), ``action``, ``role`` and ``text``.  A ``delta`` adds its
    text to the message; any other action (``message``, ``edit``,
    ``regenerate``) starts the text anew.  Returns ``conv_id``, ``seq`` (of the
    message's first event), ``role`` (of its first event that has one) and
    ``text``, one row for each message.

    NULL texts are empty and a NULL ``seq`` comes first.  Of events with equal
    ``seq``, deltas come last, then texts decide.  Events without a
    ``message_id`` are one message of their conversation.  Work is dealt out by
    message, so a conversation with very many events is spread over tasks.
    """
    event = F.struct("seq", F.col("action").eqNullSafe("delta").alias("adds"),
                     F.coalesce("text", F.lit("")).alias("text"), "role")
    messages = events.select("conv_id", "message_id", event.alias("event")).groupBy("conv_id", "message_id").agg(
        F.array_sort(F.collect_list("event")).alias("log"))
    restart = F.array_max(F.filter("log", lambda e: ~e.adds))
    live = F.filter("log", lambda e: F.col("restart").isNull() | (e >= F.col("restart")))
    return messages.withColumn("restart", restart).select(
        "conv_id", F.get("log", F.lit(0)).seq.alias("seq"),
        F.get(F.filter(F.transform("log", lambda e: e.role), lambda r: r.isNotNull()), F.lit(0)).alias("role"),
        F.array_join(F.transform(live, lambda e: e.text), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Render each conversation as one string of marked turns.

    ``messages`` has ``conv_id``, ``seq``, ``role`` and ``text``.  Returns
    ``conv_id``, ``formatted`` and ``segments``: the same string in pieces with
    a ``loss`` flag, which holds for the assistant's texts and nothing else.
    Control strings inside texts are escaped; :func:`read_turns` undoes it.
    NULL roles and texts are empty; messages with equal ``seq`` are ordered by
    role, then text.
    """
    turn = F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), _escape_role(t.role), F.lit("\n")), no),
        piece(_escape(t.text), t.role == LEARNED_ROLE),
        piece(F.lit(f"{END}\n"), no))))
    return turns.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(formatted: str) -> Column:
    """The turns (``role`` and ``text``) of a rendered conversation."""
    marked = F.split(formatted, r"<\|im_start\|>")
    head = lambda t: F.instr(t, "\n")
    return F.transform(F.slice(marked, 2, F.greatest(F.size(marked) - 1, F.lit(0))), lambda t: F.struct(
        _unescape_role(F.substring(t, F.lit(1), head(t) - 1)).alias("role"),
        _unescape(F.substring(t, head(t) + 1, F.length(t) - head(t) - len(END) - 1)).alias("text")))


def _escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|``, so no control string remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on one line."""
    return _escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(_unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Rebuild and render conversations, then read turns and loss text back.

    Digests of what is read back let a training set be compared with its logs.
    """
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: _unescape(s.text))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (render(fold_events(events))
            .select("conv_id", "formatted", read_turns("formatted").alias("turns"), F.array_join(learned, "").alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(turns, "")).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
