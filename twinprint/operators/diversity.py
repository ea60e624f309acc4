"""MaxMin diversity selection: pick molecules that are as dissimilar as possible."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinprint.functions.vectorized import SetBatch, map_set_batches
from twinprint.operators.collection import Collection
from twinprint.session import shuffle_partitions
from twinprint.sources.tables import create_report_df

# Number of sets shortlisted per library scan. Picks are taken from them until the cutoff is passed.
SHORTLIST_SIZE = 10_000

_FARTHEST_FIRST = [("closeness", "ascending"), ("set_id", "ascending")]


def pick_diverse(
    collection: Collection, num_picks: int, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return ``(pick_rank, id, max_similarity, represented)`` using exact farthest-first traversal.

    The lowest id is picked first. Each later pick is the molecule with the lowest maximum
    similarity to the previous picks, breaking ties by lowest id. Each molecule is represented by
    its most similar pick, breaking ties by earliest pick.

    Maximum similarity never decreases as picks are added, so the best candidate in a shortlist of
    the farthest sets is also the best in the library as long as it is within the shortlist's
    cutoff. The library is rescanned only after the cutoff is passed, and is never shuffled.
    """
    sets = collection.sets["set_id", "copies", "bits"]
    picks = []
    picked_bits = []
    while len(picks) < num_picks and len(
        shortlist := _find_farthest_sets(sets, picked_bits, shortlist_size)
    ):
        ids = shortlist["set_id"].to_numpy()
        max_similarity = shortlist["closeness"].to_numpy()
        cutoff = (max_similarity[-1], ids[-1])
        candidates = SetBatch.from_arrow(shortlist["bits"])
        while len(picks) < num_picks:
            best_idx = np.lexsort((ids, max_similarity))[0]
            if (max_similarity[best_idx], ids[best_idx]) > cutoff:
                break
            picks.append(
                (
                    len(picks) + 1,
                    ids[best_idx],
                    max_similarity[best_idx] if picks else None,
                )
            )
            picked_bits.append(shortlist["bits"][best_idx].as_py())
            max_similarity = np.maximum(
                max_similarity, candidates.take([best_idx]).similarities(candidates)[0]
            )

    picked_sets = _as_batch(picked_bits)
    nearest_pick = map_set_batches(
        lambda batch: pa.array(picked_sets.similarities(batch).argmax(axis=0)),
        "long",
        "bits",
    )
    sets_by_pick = sets.groupBy((nearest_pick + 1).cast("int").alias("pick_rank"))
    picks_df = create_report_df(
        sets.sparkSession, picks, "pick_rank int, id long, max_similarity double"
    )
    return picks_df.join(
        sets_by_pick.agg(F.sum("copies").alias("represented")), "pick_rank"
    )


def _as_batch(sets: list[list[int]]) -> SetBatch:
    return SetBatch.from_arrow(pa.array(sets, pa.list_(pa.int32())))


def _find_farthest_sets(
    sets: DataFrame, picked_bits: list[list[int]], limit: int
) -> pa.Table:
    """Return the ``limit`` unpicked sets least similar to the picks, by ascending ``closeness``."""
    picked_sets = _as_batch(picked_bits)

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in batches:
            max_similarity = picked_sets.similarities(
                SetBatch.from_arrow(batch["bits"])
            ).max(0, initial=0)
            scored = batch.append_column("closeness", pa.array(max_similarity)).filter(
                max_similarity < 1
            )
            ordered = pa.Table.from_batches([*top_k, scored]).sort_by(_FARTHEST_FIRST)
            top_k = ordered[:limit].to_batches()
        yield from top_k

    schema = "set_id long, bits array<int>, closeness double"
    partition_top_k = sets["set_id", "bits"].mapInArrow(find_partition_top_k, schema)
    # Merge in two stages so that no single task receives the results of every partition.
    merged = partition_top_k.repartition(
        math.isqrt(shuffle_partitions(sets.sparkSession)), "set_id"
    )
    return merged.orderBy("closeness", "set_id").limit(limit).toArrow()
