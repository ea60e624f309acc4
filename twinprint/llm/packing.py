"""Sequence packing: combine document pieces into training sequences with little padding.

Shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021) needs only the length
histogram, so planning time is independent of the number of pieces. Each piece is then assigned to a
sequence by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from twinprint.errors import InputError
from twinprint.llm.documents import nest_row, unnest_row, with_shuffled_rank
from twinprint.settings import SEED
from twinprint.sources.scratch import materialize
from twinprint.sources.tables import create_report_df


class Placement(NamedTuple):
    """An assignment of equal-length ``pieces`` to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Assign lengths in descending order, each to the shortest packs with enough free capacity.

    Packs with the same pattern share one heap entry, ``(used tokens, first sequence, count)``, and
    are updated together. Each length adds at most two patterns, so there are at most ``2 * capacity``.
    """
    patterns, n_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                used, first_sequence, count = heapq.heappop(patterns)
                if count > remaining:
                    heapq.heappush(
                        patterns, (used, first_sequence + remaining, count - remaining)
                    )
                    count = remaining
                # Keep adding pieces of this length while these packs remain the shortest.
                gap = (patterns[0][0] if patterns else capacity) - used
                per_sequence = min(
                    gap // length + 1, (capacity - used) // length, remaining // count
                )
            else:
                per_sequence = min(capacity // length, remaining)
                used = 0
                first_sequence = n_sequences
                count = remaining // per_sequence
                n_sequences += count
            yield Placement(
                length, rank, count * per_sequence, per_sequence, first_sequence, used
            )
            heapq.heappush(
                patterns, (used + per_sequence * length, first_sequence, count)
            )
            rank += count * per_sequence


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "start"),
    seed: int = SEED,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it; both start at 0 and have no gaps.

    No sequence exceeds ``capacity`` tokens. Pieces of equal ``length`` are ranked by a seeded hash
    of their ``keys``, so the result does not depend on row order or partitioning. Rows with
    duplicate or null keys are all packed, with ties broken arbitrarily. A length that is null or
    outside 1 to ``capacity`` raises ``InputError``. Empty input gives an empty result.
    """
    rows = materialize(
        nest_row(pieces, col("length").cast("long"), struct(*keys).alias("key"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_report_df(
        pieces.sparkSession, plan_packs(histogram, capacity), schema
    )

    ranked = with_shuffled_rank(rows, ["length"], "key", seed)
    local_rank = col("rank") - col("first_rank")
    matched = ranked.join(broadcast(plan), "length").where(
        local_rank.between(0, col("pieces") - 1)
    )
    packed = matched.withColumn("turn", local_rank).selectExpr(
        "row",
        "first_sequence + turn DIV per_sequence AS sequence_id",
        "first_offset + turn % per_sequence * length AS offset",
    )
    return unnest_row(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return ``(sequence_id, ids, lengths)``: each sequence's padded token ids and piece lengths.

    ``ids`` are little-endian unsigned 32-bit integers. ``lengths`` are used to mask attention across
    document boundaries.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", padded, col("pieces.length").alias("lengths")
    )
