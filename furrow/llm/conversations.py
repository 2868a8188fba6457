"""Reconstruct conversation threads in reply order from quoted messages, and strip the quoted text."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.quote_parsing import parse_message
from furrow.llm.reply_order import rank_threads, walk_threads
from furrow.llm.rows import null_to_empty, store
from furrow.operators.running import max_before

Step = Callable[[DataFrame], DataFrame]

_MESSAGE_KEYS = ["thread", "message"]
_PASSAGE_KEYS = ["passage", "thread"]


def link_quotations(
    messages: DataFrame, *, messages_per_task: int = 20_000
) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to the messages it quotes and compute reply order.

    A quoted passage is attributed to the latest earlier message in the conversation that contains it unquoted. At
    each quote level, the original is the message that contributes the most quoted text, with ties going to the later
    one. A message's parent is the original at its shallowest linked level, falling back to the previous message.

    Returns one row per message, so a conversation never has to fit in a single row: ``conv_id``, ``position``
    (depth-first, zero-based), ``depth``, ``turn``, ``role``, ``reply_to`` (the parent's turn), ``quoted_turns``
    (ordered by level) and ``text`` with quotes removed. Unmatched quotes are also removed, and quote-only messages
    are kept with empty text.

    Null text is treated as empty, null roles are preserved, null turns sort last, and rows with a null ``conv_id``
    form one conversation. Rows are deduplicated, and distinct messages with the same turn are ordered by hash. Other
    columns are ignored, and empty input produces no rows. ``messages_per_task`` does not affect the result.
    """
    content_hash = F.xxhash64(F.isnull("role"), "role", null_to_empty("text")).alias(
        "content"
    )
    parsed_df = store(
        messages.select(
            F.struct("conv_id").alias("thread"),
            F.struct(F.isnull("turn").alias("lacks_turn"), "turn", content_hash).alias(
                "message"
            ),
            "role",
            parse_message("text").alias("parts"),
        ).select(*_MESSAGE_KEYS, "role", "parts.*")
    )
    long_threads_df = store(
        parsed_df.groupBy("thread").count().filter(F.col("count") > messages_per_task)
    )
    max_thread_size = long_threads_df.agg(F.max("count")).first()[0]
    if max_thread_size is None:
        return _link_messages(parsed_df, _trace_by_thread, walk_threads)
    short_df = store(parsed_df.join(long_threads_df, "thread", "left_anti"))
    long_df = store(
        parsed_df.join(long_threads_df, "thread", "left_semi").dropDuplicates(
            _MESSAGE_KEYS
        )
    )
    linked_long_df = _link_messages(
        long_df, _trace_in_slices, partial(rank_threads, longest=max_thread_size)
    )
    return _link_messages(short_df, _trace_by_thread, walk_threads).unionByName(
        linked_long_df
    )


def _link_messages(parsed_df: DataFrame, trace_quotes: Step, order: Step) -> DataFrame:
    """Link and order messages using hashes and keys. The only text shuffled is the unquoted text, and only once.

    Duplicates of a message scale all its character counts equally, so they do not affect the links.
    """
    quoted_df = store(
        _collect_quoted_messages(
            trace_quotes(parsed_df.select(*_MESSAGE_KEYS, "passages"))
        )
    )
    parents_df = quoted_df.select(
        *_MESSAGE_KEYS, F.col("originals")[0].alias("answers")
    )
    ordered_df = order(
        parsed_df.select(*_MESSAGE_KEYS)
        .distinct()
        .join(parents_df, _MESSAGE_KEYS, "left")
    )
    return (
        parsed_df.drop("passages")
        .dropDuplicates(_MESSAGE_KEYS)
        .join(ordered_df, _MESSAGE_KEYS)
        .join(quoted_df, _MESSAGE_KEYS, "left")
        .select(
            "thread.conv_id",
            "position",
            "depth",
            "message.turn",
            "role",
            F.col("parent.turn").alias("reply_to"),
            F.coalesce("originals.turn", F.array()).alias("quoted_turns"),
            "text",
        )
    )


def _explode_passage_mentions(
    messages: DataFrame,
) -> tuple[DataFrame, list[Column], Column]:
    """Return one row per passage mention, the chronological sort order, and the source message (null for quotes).

    A join would be quadratic for passages that appear often both quoted and unquoted. Instead, callers sort the
    mentions and forward-fill the latest source message as ``original``.
    """
    source_message = F.when(F.col("level") == 0, F.col("message"))
    return (
        messages.select(*_MESSAGE_KEYS, F.inline("passages")),
        [F.col("message"), F.desc("level")],
        source_message,
    )


def _trace_by_thread(messages: DataFrame) -> DataFrame:
    """Resolve quote sources in short threads. Repartitions once before exploding; later groupings reuse the shuffle."""
    mentions_df, order_by, source_message = _explode_passage_mentions(
        messages.repartition("thread")
    )
    window = (
        Window.partitionBy(*_PASSAGE_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return mentions_df.withColumn(
        "original", F.last(source_message, ignorenulls=True).over(window)
    )


def _trace_in_slices(messages: DataFrame) -> DataFrame:
    mentions_df, order_by, source_message = _explode_passage_mentions(messages)
    return max_before(
        store(mentions_df), _PASSAGE_KEYS, order_by, source_message, "original"
    )


def _collect_quoted_messages(traced_df: DataFrame) -> DataFrame:
    """Collect the ``originals`` of each quoting message, one per linked quote level."""
    linked_df = traced_df.filter((F.col("level") > 0) & F.isnotnull("original"))
    chars_df = linked_df.groupBy(*_MESSAGE_KEYS, "level", "original").agg(
        F.sum("chars").alias("chars")
    )
    best_df = chars_df.groupBy(*_MESSAGE_KEYS, "level").agg(
        F.max(F.struct("chars", "original"))["original"].alias("original")
    )
    sorted_by_level = F.sort_array(F.collect_list(F.struct("level", "original")))
    return best_df.groupBy(*_MESSAGE_KEYS).agg(
        sorted_by_level["original"].alias("originals")
    )
