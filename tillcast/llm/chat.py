"""Convert logged chat turns into training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history with every request stores each conversation many times, one
exchange longer each time. A rolling hash identifies every prefix of every conversation, and an anti-join
keeps the conversations whose full hash matches no proper prefix of another. Only digests are compared.
Turns are hashed and rendered in blocks, which supports any conversation length and any number of ties.

A *turns* table has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role
defaults to ``user`` and a null text to an empty string. Rows are deduplicated on all four columns. Turns
are ordered by ``turn``, nulls last, with ties broken by content digest. Rows with a null ``conv_id`` are
dropped. Empty input produces an empty result.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    least,
    length,
    lit,
    posexplode_outer,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.llm.frames import skew_safe_join
from tillcast.llm.ranks import with_rank
from tillcast.storage.scratch import materialize, materialize_with_metrics

_TURNS_PER_BLOCK = 64
_TURNS_PER_SEGMENT = 16 * _TURNS_PER_BLOCK
_SKEW_THRESHOLD_ROWS = 2 * _TURNS_PER_SEGMENT
_MAX_BROADCAST_SEGMENTS = 10**5
_MAX_TURN_NUMBER = 2**63 - 1
# Two independent 64-bit hashes form a 128-bit prefix hash.
_HASH_COLUMNS = ("low", "high")


class ChatTemplate(NamedTuple):
    """Turn format: ``start``, role, ``after_role``, text, ``end``, ``separator``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render maximal conversations as ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``.

    Each conversation is one row (part 0) unless it has more than ``part_turns`` turns, in which case it is
    split into parts that concatenate to the full text. ``trained_spans`` holds the code point ranges to
    compute the loss on: the trained role's messages, including their end markers. Template markers inside
    a role or text are escaped by inserting a space, so logged content cannot inject a turn.
    """
    cleaned = _clean_turns(turns)
    ranked = _assign_turn_positions(cleaned)
    segment = _assign_block(_TURNS_PER_SEGMENT).alias("stretch")
    maximal_turns = skew_safe_join(
        ranked, _drop_prefix_conversations(ranked), "conv_id"
    )
    segments = (
        cleaned.groupBy("conv_id", segment)
        .agg(
            sort_array(
                collect_set(struct("turn", F.hex("digest"), "role", "text"))
            ).alias("said")
        )
        .join(
            maximal_turns.groupBy("conv_id", segment).agg(
                F.min("position"), F.max("n_turns")
            ),
            ["conv_id", "stretch"],
        )
        .toDF("conv_id", "stretch", "said", "first", "n_turns")
    )
    # Nearly every conversation fits in a single segment, so its text is shuffled only once.
    is_complete = col("n_turns") <= least(size("said"), lit(part_turns))
    regrouped = (
        segments.filter(~is_complete)
        .select("conv_id", "first", posexplode_outer("said").alias("nth", "one"))
        .groupBy(
            "conv_id", expr(f"int((first + nth) div {part_turns:d})").alias("part")
        )
        .agg(sort_array(collect_list("one")).alias("said"))
    )
    return _render_parts(
        regrouped.union(segments.filter(is_complete).select("conv_id", lit(0), "said")),
        template,
    )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation that is not a prefix of a longer one.

    Identical conversations are deduplicated, keeping the smallest ``conv_id``.
    """
    return _drop_prefix_conversations(_assign_turn_positions(_clean_turns(turns)))


def _clean_turns(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit("user"))
    text = coalesce("text", lit(""))
    cleaned = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN_NUMBER)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256))
        .substr(1, 16)
        .alias("digest"),
    )
    return _with_split_counts(cleaned)


def _with_split_counts(turns: DataFrame) -> DataFrame:
    """Add ``ways``, the number of buckets per turn number in segments skewed by ties. It is null elsewhere."""
    segmented = turns.withColumn("stretch", expr(f"turn div {_TURNS_PER_SEGMENT}"))
    segment_sizes = (
        segmented.groupBy("conv_id", "stretch", "turn")
        .count()
        .groupBy("conv_id", "stretch")
        .agg(
            F.sum("count").alias("rows"),
            ceil(F.max("count") / _TURNS_PER_SEGMENT).alias("ways"),
        )
    )
    skewed = segment_sizes.filter(col("rows") > _SKEW_THRESHOLD_ROWS).drop("rows")
    skewed, metrics = materialize_with_metrics(skewed, count=count("*"))
    split_counts = (
        broadcast(skewed) if metrics["count"] <= _MAX_BROADCAST_SEGMENTS else skewed
    )
    return segmented.join(split_counts, ["conv_id", "stretch"], "left").drop("stretch")


def _assign_block(block_size: int) -> Column:
    """Return a key for blocks of ``block_size`` turn numbers, splitting skewed ones by turn and digest range."""
    turn = when(col("ways").isNotNull(), col("turn"))
    digest_bucket = expr(
        "shiftright(bigint(conv(hex(substring(digest, 1, 4)), 16, 10)) * ways, 32)"
    )
    return struct(
        expr(f"turn div {block_size:d}").alias("turns"),
        turn.alias("turn"),
        digest_bucket.alias("digests"),
    )


def _assign_turn_positions(turns: DataFrame) -> DataFrame:
    """Return each distinct turn's digest, its ``position`` in the conversation and the total ``n_turns``."""
    deduped = turns.select("conv_id", "turn", "digest", "ways").distinct()
    block = _assign_block(_TURNS_PER_BLOCK)
    return materialize(
        with_rank(
            deduped,
            ["conv_id"],
            block,
            ["turn", "digest"],
            rank="position",
            total="n_turns",
        )
    )


def _compute_prefix_hashes(ranked_turns: DataFrame) -> DataFrame:
    """Hash every prefix as the XOR of its turns' (position, digest) hashes, so that blocks can be combined."""
    turn_hashes = ranked_turns.select(
        "conv_id",
        "position",
        (col("position") == col("n_turns") - 1).alias("whole"),
        expr(f"position div {_TURNS_PER_BLOCK}").alias("block"),
        *(
            xxhash64(lit(name), "position", "digest").alias(name)
            for name in _HASH_COLUMNS
        ),
    )
    prior_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_hashes = (
        turn_hashes.groupBy("conv_id", "block")
        .agg(*(bit_xor(name).alias(name) for name in _HASH_COLUMNS))
        .select(
            "conv_id",
            "block",
            *(
                bit_xor(name).over(prior_window).alias(f"carried_{name}")
                for name in _HASH_COLUMNS
            ),
        )
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("position")
    hash_cols = (
        bit_xor(name)
        .over(block_window)
        .bitwiseXOR(zeroifnull(f"carried_{name}"))
        .alias(name)
        for name in _HASH_COLUMNS
    )
    return turn_hashes.join(prior_hashes, ["conv_id", "block"]).select(
        "conv_id", "whole", *hash_cols
    )


def _drop_prefix_conversations(ranked_turns: DataFrame) -> DataFrame:
    prefixes = _compute_prefix_hashes(ranked_turns)
    # Deduplicate both sides by hash before the join, since many conversations share a prefix.
    full_hashes = (
        prefixes.filter("whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter("not whole").select(*_HASH_COLUMNS).distinct()
    return full_hashes.join(proper_prefixes, list(_HASH_COLUMNS), "anti").select(
        "conv_id"
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.start),
            _sanitize_content(turn["role"], template),
            lit(template.after_role),
        )
        text = concat(
            header,
            _sanitize_content(turn["text"], template),
            lit(template.end + template.separator),
        )
        is_trained = turn["role"] == template.trained_role
        return struct(
            length(header).alias("header"),
            text.alias("text"),
            is_trained.alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["reach"] + turn["header"]
        turn_end = acc["reach"] + length(turn["text"])
        span = struct(
            start.alias("start"), (turn_end - len(template.separator)).alias("end")
        )
        spans = when(turn["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(turn_end.alias("reach"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<reach: int, spans: array<struct<start: int, end: int>>>"
    )
    return parts.withColumn("said", transform("said", render_turn)).select(
        "conv_id",
        "part",
        size("said").cast("long").alias("n_turns"),
        array_join("said.text", "").alias("text"),
        aggregate("said", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )


def _sanitize_content(content: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        if len(marker.strip()) > 1:
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return content
