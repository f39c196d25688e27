"""Format preference pairs for training as a shared prompt, a chosen completion and a rejected completion.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Loss masks are 1 for
assistant text in a completion and for its end-of-turn token. The two special tokens get the first ids after the
tokenizer's vocabulary, so text that contains a literal marker cannot inject a turn.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    iter_chunk_slices,
    map_batches,
    lengths_to_offsets,
)
from riskloom.llm.tokenizing import TextEncoder
from riskloom.operators.joins import join_lookup

_SIDES = ("chosen", "rejected")
_SEGMENTS = ("prompt", *_SIDES)
_IDS = pa.list_(pa.int32())
_MASK = pa.list_(pa.int8())
_FORMATTED_SCHEMA = pa.schema(
    {
        "pair_id": pa.int64(),
        "part": pa.struct(
            {"unnumbered": pa.bool_(), "from_turn": pa.int64(), "slice": pa.int64()}
        ),
        "n_prompt_turns": pa.int32(),
        **{segment: pa.string() for segment in _SEGMENTS},
        "prompt_ids": _IDS,
        "chosen_ids": _IDS,
        "chosen_mask": _MASK,
        "rejected_ids": _IDS,
        "rejected_mask": _MASK,
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn rendering settings. Each output row is limited to roughly ``2**part_bits`` messages per side."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"
    part_bits: int = 10


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    encoder: TextEncoder,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
) -> DataFrame:
    """Pair two message tables (an integer id, ``turn``, ``role``, ``text``) that use the same turn numbering.

    Returns ``pair_id``, ``part``, ``n_prompt_turns``, the ``prompt``, ``chosen`` and ``rejected`` texts with their
    token ids, and the loss masks of both completions. Nothing is truncated: a pair too long for one part spans several
    rows, and concatenating each column in ``part`` order reconstructs it.

    Duplicate rows are dropped. Messages with the same turn are ordered by hash, and those with a null turn come last,
    in a separate part. Null text becomes empty, a null role becomes ``unknown``, and all null ids form one pair.
    Identical conversations have empty completions, and a conversation present on only one side has an empty prompt.
    """
    sides = (
        _select_messages(df, side, id_column)
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    messages = _with_part(DataFrame.union(*sides), template.part_bits)
    parts = join_lookup(
        _collect_by_side(messages, F.col("message")),
        _find_early_divergences(messages),
        ["pair_id"],
    )

    turns_equal = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_length = (
        F.array_position(F.array_append(turns_equal, False), False).cast("int") - 1
    )
    n_prompt_turns = F.col("n_prompt_turns")
    split = parts.withColumn(
        "n_prompt_turns",
        F.when(F.col("part") > F.col("diverged"), 0).otherwise(prefix_length),
    )
    segments = split.select(
        "pair_id",
        "part",
        n_prompt_turns,
        F.slice("chosen", 1, n_prompt_turns).alias("prompt"),
        *(
            F.slice(side, n_prompt_turns + 1, F.size(side)).alias(side)
            for side in _SIDES
        ),
    )
    encoder_bc = chosen.sparkSession.sparkContext.broadcast(encoder)

    def format_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = {
                segment: _render(batch[segment], template) for segment in _SEGMENTS
            }
            for chunk in iter_chunk_slices(
                pc.binary_join_element_wise(*texts.values(), ""), 4 * CHUNK_BYTES
            ):
                rows = batch[chunk]
                columns = {name: rows[name] for name in rows.column_names} | {
                    s: texts[s][chunk] for s in _SEGMENTS
                }
                ids, masks = _tokenize(
                    pa.concat_arrays([rows[s] for s in _SEGMENTS]),
                    encoder_bc.value,
                    template,
                )
                for index, segment in enumerate(_SEGMENTS):
                    segment_slice = slice(index * len(rows), (index + 1) * len(rows))
                    columns |= {
                        f"{segment}_ids": ids[segment_slice],
                        f"{segment}_mask": masks[segment_slice],
                    }
                yield pa.record_batch(
                    [columns[name] for name in _FORMATTED_SCHEMA.names],
                    _FORMATTED_SCHEMA,
                )

    return map_batches(segments, format_batches, _FORMATTED_SCHEMA)


def _select_messages(df: DataFrame, side: str, id_column: str) -> DataFrame:
    turn = F.col("turn").cast("long").alias("turn")
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    text = F.coalesce("text", F.lit("")).alias("text")
    message = F.struct(
        turn, F.xxhash64(turn, role, text).alias("hash"), role, text
    ).alias("message")
    return df.select(
        F.col(id_column).cast("long").alias("pair_id"),
        F.lit(side).alias("side"),
        message,
    )


def _with_part(messages: DataFrame, part_bits: int) -> DataFrame:
    """Assign parts by block of turn numbers. Blocks oversized due to repeated turns are split by turn and hash."""
    turn = F.col("message.turn")
    slice_bits = F.col("slice_bits")
    blocks = messages.withColumn(
        "block", F.shiftleft(F.shiftright(turn, part_bits), part_bits)
    )
    # The count includes both sides, so slices are half full on average, leaving headroom for uneven hashing.
    required_bits = F.ceil(F.log2(F.count("*"))).cast("int") - part_bits
    oversized = (
        blocks.groupBy("pair_id", "block")
        .agg(required_bits.alias("slice_bits"))
        .filter(slice_bits > 1)
    )
    part = F.struct(
        turn.isNull().alias("unnumbered"),
        F.when(slice_bits.isNotNull(), turn)
        .otherwise(F.col("block"))
        .alias("from_turn"),
        F.zeroifnull(F.expr("shiftright(message.hash, 64 - slice_bits)")).alias(
            "slice"
        ),
    )
    with_slice_bits = join_lookup(
        blocks, oversized, ["pair_id", "block"], salt_by=F.col("message.hash")
    )
    return with_slice_bits.select("pair_id", part.alias("part"), "side", "message")


def _collect_by_side(messages: DataFrame, value: Column) -> DataFrame:
    """Collect each side's distinct values into a sorted array per pair and part."""
    sides = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, value))).alias(side)
        for side in _SIDES
    )
    return messages.groupBy("pair_id", "part").agg(*sides)


def _find_early_divergences(messages: DataFrame) -> DataFrame:
    """Find the first differing part of the few pairs that diverge before their last part. Shuffles only hashes."""
    diverged = F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("part")))
    pairs = _collect_by_side(messages, F.col("message.hash")).groupBy("pair_id")
    return pairs.agg(
        F.when(diverged < F.max("part"), diverged).alias("diverged")
    ).dropna(subset="diverged")


def _render(conversations: pa.ListArray, template: ChatTemplate) -> pa.StringArray:
    turns, offsets = _flatten_turns(conversations)
    fragments = (
        template.turn_start,
        turns.field("role"),
        "\n",
        turns.field("text"),
        f"{template.turn_end}\n",
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pc.binary_join_element_wise(*fragments, "")),
        "",
    )


def _tokenize(
    conversations: pa.ListArray, encoder: TextEncoder, template: ChatTemplate
) -> tuple[pa.ListArray, ...]:
    """Return token ids and loss masks. Turn fragments are encoded separately so no token crosses a mask boundary."""
    turns, offsets = _flatten_turns(conversations)
    headers = pc.binary_join_element_wise(turns.field("role"), "\n", "")
    encoded = encoder.encode(
        pa.concat_arrays([headers, turns.field("text"), pa.array(["\n"])])
    )
    special_tokens = pa.array(
        [[encoder.vocabulary_size], [encoder.vocabulary_size + 1]], _IDS
    )

    header_idx = np.arange(len(turns))
    text_idx, (newline_idx, start_idx, end_idx) = header_idx + len(turns), range(
        2 * len(turns), 2 * len(turns) + 3
    )
    layout = np.column_stack(
        np.broadcast_arrays(start_idx, header_idx, text_idx, end_idx, newline_idx)
    )
    is_trained_role = pc.equal(turns.field("role"), template.trained_role).to_numpy(
        zero_copy_only=False
    )
    fragment_mask = np.outer(is_trained_role, [0, 0, 1, 1, 0]).astype(np.int8)

    fragments = pa.concat_arrays([encoded, special_tokens]).take(layout.ravel())
    bounds = fragments.offsets.to_numpy()
    mask = pa.array(np.repeat(fragment_mask.ravel(), np.diff(bounds)))
    return tuple(
        pa.ListArray.from_arrays(bounds[offsets * layout.shape[1]], arr)
        for arr in (fragments.values, mask)
    )


def _flatten_turns(conversations: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    return conversations.flatten(), lengths_to_offsets(
        conversations.value_lengths().to_numpy()
    )
