"""Bitsets of small integers ("slots") stored as ``array<bigint>``, with 64 slots per word.

Bitsets are built with a fixed-width hash aggregate, which deduplicates slots, partially aggregates before the
shuffle and uses constant space regardless of the number of rows per key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.planning import constant_array

_SET_BITS_BY_BYTE = [
    [bit for bit in range(8) if byte >> bit & 1] for byte in range(256)
]


def _word_indices(width: int) -> range:
    return range(max(1, (width + 63) // 64))


def _word_array(words: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(words)})")


def _bit_mask_sql(slot: str, word: int) -> str:
    return f"if(shiftright({slot}, 6) = {word}, shiftleft(1L, {slot} & 63), 0L)"


def empty(width: int) -> Column:
    """Return an empty bitset."""
    return _word_array("0L" for _ in _word_indices(width))


def collect_bitset(slot: str, width: int) -> Column:
    """Aggregate a group's slots into a bitset, ignoring nulls."""
    return _word_array(
        f"bit_or({_bit_mask_sql(slot, word)})" for word in _word_indices(width)
    )


def from_array(slots: str, width: int) -> Column:
    """Build a bitset from an ``array<int>`` of slots, ignoring nulls and negative values."""
    return _word_array(
        f"aggregate({slots}, 0L, (word, slot) -> word | {_bit_mask_sql('slot', word)})"
        for word in _word_indices(width)
    )


def difference(left: str, right: str, width: int) -> Column:
    """Return a bitset of the slots that are in ``left`` but not in ``right``."""
    return _word_array(
        f"{left}[{word}] & ~{right}[{word}]" for word in _word_indices(width)
    )


def count_among(bitset: str, slots: Iterable[int]) -> Column:
    """Count how many of the given slots are set."""
    masks: dict[int, int] = {}
    for slot in slots:
        masks[slot // 64] = masks.get(slot // 64, 0) | 1 << slot % 64
    signed_masks = {word: mask - (mask >> 63 << 64) for word, mask in masks.items()}
    return F.expr(
        " + ".join(
            f"bit_count({bitset}[{word}] & {mask}L)"
            for word, mask in signed_masks.items()
        )
        or "0"
    )


def to_bit_string(bitset: str, width: int) -> Column:
    """Format the bitset as one character per slot: ``1`` if set, ``0`` otherwise."""
    digits = ", ".join(
        f"reverse(lpad(bin({bitset}[{word}]), 64, '0'))"
        for word in _word_indices(width)
    )
    return F.expr(f"left(concat({digits}), {width})")


def explode_members(df: DataFrame, bitset: str, width: int) -> DataFrame:
    """Replace the bitset with a ``slot`` column, one row per set bit. Decodes a byte at a time using codegen."""
    return (
        df.withColumn("_byte", F.explode(_byte_indices(width)))
        .withColumn("_bit", F.explode(_set_bit_positions(bitset, F.col("_byte"))))
        .selectExpr(f"* EXCEPT ({bitset}, _byte, _bit)", "_byte * 8 + _bit AS slot")
    )


def to_array(bitset: str, width: int) -> Column:
    """Convert the bitset to an ``array<int>`` of slots in ascending order."""

    def decode_byte(byte_index: Column) -> Column:
        return F.transform(
            _set_bit_positions(bitset, byte_index), lambda bit: byte_index * 8 + bit
        )

    return F.flatten(F.transform(_byte_indices(width), decode_byte))


def _byte_indices(width: int) -> Column:
    return constant_array(range((width + 7) // 8), "int")


def _set_bit_positions(bitset: str, byte_index: Column) -> Column:
    """Return the positions of the set bits within one byte of a bitset."""
    shifted = F.call_function(
        "shiftright",
        F.col(bitset)[F.shiftright(byte_index, 3)],
        byte_index.bitwiseAND(7) * 8,
    )
    return constant_array(_SET_BITS_BY_BYTE, "array<int>")[
        shifted.bitwiseAND(255).cast("int")
    ]
