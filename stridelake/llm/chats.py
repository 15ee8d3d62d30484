"""Turning chat logs into training text, with built-in functions only.

A service that logs the whole history at every request leaves each conversation several times, each
snapshot a prefix of the next. A rolling hash of every prefix finds those snapshots, an anti join
drops them, and only what is left is rendered.

Turns are handled in parts of consecutive turn numbers, so no task gathers a long conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.arrays import offsets
from stridelake.llm.documents import sanitized_text
from stridelake.sources.scratch import materialize

_PART = ["conv_id", "part"]

# Two hashes of 64 bits each, so that billions of prefixes do not collide.
_HASH_COLUMNS = ["hash_0", "hash_1"]


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around the role and text of a turn. The default is ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    reply_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the conversations of (conv_id, turn, role, text) that begin no longer one.

    A row holds the turns whose number divided by ``part_turns`` is its ``part``, which for all
    but endless logs is the whole conversation: conv_id, part, n_turns, n_copies, text and
    reply_spans. The spans (start, end) cover each reply and its end mark, in code points, for
    masking the loss. Of ``n_copies`` equal conversations, the one with the smallest id stays.

    Conversations are compared by their roles and texts in order, not by turn numbers. Repeated
    rows count once. Turns with one number are ordered by role and text, and a null number counts
    as 0. A null role or text is empty, and a row without conv_id is dropped. Other columns are not
    read, and an empty table gives no rows.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turn = F.struct(
        number.alias("number"), role.alias("role"), sanitized_text().alias("text")
    )
    parts = (
        turns.filter(F.col("conv_id").isNotNull())
        .select(
            "conv_id", F.floor(number / part_turns).alias("part"), turn.alias("turn")
        )
        .groupBy(*_PART)
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
    )
    parts = materialize(parts.withColumn("n_turns", F.size("turns")))
    maximal = _drop_prefix_conversations(materialize(_prefix_hashes(parts)))
    wanted = parts.select(*_PART).join(maximal, "conv_id")
    return parts.join(wanted, _PART).select(
        *_PART, "n_turns", "n_copies", *_render_turns(template)
    )


def _prefix_hashes(parts: DataFrame) -> DataFrame:
    """For each turn, the hash of its conversation up to it, and whether it ``is_last``.

    The hash rolls by exclusive or over the hashes of (place, role, text). So each part is hashed
    by itself, and only its total is carried on to the later parts.
    """
    in_order = Window.partitionBy("conv_id").orderBy("part")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    extents = parts.select(
        *_PART,
        F.coalesce(F.sum("n_turns").over(earlier), F.lit(0)).alias("first"),
        F.sum("n_turns").over(Window.partitionBy("conv_id")).alias("length"),
    )

    def digest(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        return F.array(*(F.xxhash64(F.lit(lane), role, text) for lane in _HASH_COLUMNS))

    digests = parts.select(
        *_PART, F.posexplode(F.transform("turns", digest)).alias("at", "digest")
    )
    place = F.col("first") + F.col("at")
    terms = digests.join(extents, _PART).select(
        *_PART,
        "at",
        (place + 1 == F.col("length")).alias("is_last"),
        *(
            F.xxhash64(place, F.col("digest")[i]).alias(lane)
            for i, lane in enumerate(_HASH_COLUMNS)
        ),
    )
    totals = terms.groupBy(*_PART).agg(
        *(F.bit_xor(lane).alias(lane) for lane in _HASH_COLUMNS)
    )
    # What earlier parts add enters each part as a term before its first turn.
    carried = totals.select(
        *_PART,
        F.lit(-1).alias("at"),
        *(F.bit_xor(lane).over(earlier).alias(lane) for lane in _HASH_COLUMNS),
    )
    so_far = Window.partitionBy(*_PART).orderBy("at")
    return (
        terms.unionByName(carried, allowMissingColumns=True)
        .withColumns({lane: F.bit_xor(lane).over(so_far) for lane in _HASH_COLUMNS})
        .filter(F.col("at") >= 0)
        .select("conv_id", "is_last", *_HASH_COLUMNS)
    )


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Both sides are grouped before the join, so a common opening is a single row in it."""
    whole = (
        prefixes.filter("is_last")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    continued = prefixes.filter(~F.col("is_last")).select(*_HASH_COLUMNS).distinct()
    return whole.join(continued, _HASH_COLUMNS, "left_anti").select(
        "conv_id", "n_copies"
    )


def _render_turns(template: ChatTemplate) -> tuple[Column, Column]:
    def header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.before_text)
        )

    def whole(turn: Column) -> Column:
        return F.concat(header(turn), turn["text"], F.lit(template.after_text))

    def reply_span(turn: Column, start: Column) -> Column:
        first = start + F.length(header(turn))
        end = start + F.length(whole(turn))
        span = F.struct(first.alias("start"), end.alias("end"))
        return F.when(turn["role"] == template.reply_role, span)

    starts = offsets(F.transform("turns", lambda turn: F.length(whole(turn))))
    return (
        F.array_join(F.transform("turns", whole), "").alias("text"),
        F.array_compact(F.zip_with("turns", starts, reply_span)).alias("reply_spans"),
    )
