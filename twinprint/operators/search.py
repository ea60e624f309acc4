"""Similarity joins between distinct sets.

Sets are bucketed by the join keys of a scheme: ``CoveringScheme`` guarantees full recall, while
``Banding`` is an approximate MinHash search. Every candidate is verified in both cases, so there
are no false positives.

The result is a table of links. Each link has the columns of both sets, suffixed ``_a`` and ``_b``
and excluding the bits by default, their ``similarity``, and ``pairs``, the number of molecule pairs
that the link represents.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from twinprint.functions.counting import unordered_pair_count, total
from twinprint.operators import buckets, parcels
from twinprint.operators.buckets import (
    KeyScheme,
    bucket_entries,
    candidate_join_condition,
    verify_candidates,
)
from twinprint.operators.collection import Collection, filter_by_keys, expand_to_members
from twinprint.operators.covering import CoveringScheme
from twinprint.operators.crowds import Crowds, find_hubs
from twinprint.operators.minhash import Banding
from twinprint.operators.molecules import resolve_molecules, get_valid_rows
from twinprint.sources.scratch import materialize

log = logging.getLogger(__name__)

# Approximate cost of generating and shuffling one key, measured in sketch comparisons.
COMPARISONS_PER_KEY = 1_000

# With at most this many exact keys per set, replace unsuitable bands without sizing their buckets.
SMALL_EXACT_KEY_COUNT = 50

# Query batch size, in sets, that the persisted keys for repeated searches are tuned for.
QUERY_SETS_PER_SEARCH = 25_000

# Maximum number of keys pushed down as a scan filter to skip pages that do not contain them.
MAX_PUSHDOWN_KEYS = 20_000

Matcher = Callable[[Collection], DataFrame]

# Result of a candidate join: candidates, crowds, and whether to verify in bulk.
CandidateJoinResult = tuple[DataFrame, Crowds | None, bool]
JoinSharer = Callable[[Callable[[], CandidateJoinResult]], CandidateJoinResult]


@dataclass(frozen=True)
class Links:
    """A search result that separates links within crowds from the remaining ``sparse`` links.

    Links within crowds grow quadratically, so they are recomputed on each use, never materialized.
    """

    sparse: DataFrame
    crowds: Crowds | None

    def all(self) -> DataFrame:
        if self.crowds is None:
            return self.sparse
        return self.sparse.unionByName(
            self.crowds.links_within("bits_a" in self.sparse.columns)
        )

    def stored(self) -> "Links":
        """Return a copy with the sparse links materialized for reuse."""
        return replace(self, sparse=materialize(self.sparse))

    def stored_as(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a row-wise ``transform``, materializing only the sparse links' output for reuse."""
        sparse = materialize(transform(self.sparse))
        if self.crowds is None:
            return sparse
        return sparse.unionByName(
            transform(self.crowds.links_within("bits_a" in self.sparse.columns))
        )

    def spanning(self) -> DataFrame:
        """Return ``(src, dst)`` edges between distinct sets that preserve connected components."""
        edges = self.sparse.where("set_id_a != set_id_b").select("set_id_a", "set_id_b")
        return (edges.union(self.crowds.ties()) if self.crowds else edges).toDF(
            "src", "dst"
        )


def _choose_scheme(
    collection: Collection,
    tau: float,
    preferred: KeyScheme | None,
    meet_in: Sequence[Column | str],
) -> tuple[KeyScheme, DataFrame | None]:
    """Choose the join key scheme and return it with its oversized buckets.

    In a large or skewed collection, band buckets grow until the join is quadratic. Exact keys are a
    safe fallback, since they match every similar pair that the bands would. At low thresholds there
    are hundreds of exact keys per set, so they are used only if they are still cheaper.
    """

    def with_oversized_buckets(scheme: KeyScheme) -> tuple[KeyScheme, DataFrame | None]:
        if collection.profile.sets <= buckets.SETS_PER_BLOCK:
            return scheme, None
        return scheme, buckets.find_oversized_buckets(
            bucket_entries(collection.sets, scheme, meet_in)
        )

    def estimate_cost(scheme: KeyScheme, oversized: DataFrame | None) -> float:
        return COMPARISONS_PER_KEY * scheme.key_count(
            profile
        ) + buckets.estimate_comparisons(oversized)

    profile = collection.profile
    exact = CoveringScheme(profile, tau)
    has_few_keys = exact.key_count(profile) <= SMALL_EXACT_KEY_COUNT * profile.sets
    if has_few_keys and isinstance(preferred, Banding) and not preferred.suits(profile):
        return with_oversized_buckets(exact)
    scheme, oversized = with_oversized_buckets(preferred or exact)
    if (
        scheme is exact
        or oversized is None
        or estimate_cost(scheme, oversized) <= estimate_cost(exact, None)
    ):
        return scheme, oversized
    return min(
        (scheme, oversized),
        with_oversized_buckets(exact),
        key=lambda choice: estimate_cost(*choice),
    )


def _join_candidates(
    collection: Collection,
    tau: float,
    keys: KeyScheme,
    oversized: DataFrame | None,
    meet_in: Sequence[Column | str],
) -> CandidateJoinResult:
    sets = collection.sets
    entries = bucket_entries(sets, keys, meet_in)
    hubs = None if oversized is None else find_hubs(entries, oversized, tau)
    crowds = None if hubs is None else Crowds(sets, entries, hubs, tau)
    join = parcels.PackedJoin(keys, collection.profile, tau, meet_in)
    if crowds is None and not parcels.should_pack_entries(join.entry_count()):
        return (
            buckets.find_candidates_within(
                entries, oversized, candidate_join_condition(tau)
            ),
            None,
            False,
        )
    candidates = (
        crowds.candidates_across(join, oversized)
        if crowds
        else join.within(sets, oversized)
    )
    # Spark cannot estimate the candidate count, so materialize to prevent an unsafe broadcast.
    return materialize(candidates), crowds, True


def find_links(
    collection: Collection,
    tau: float,
    scheme: KeyScheme | None = None,
    meet_in: Sequence[Column | str] = (),
    with_bits: bool = False,
    join_cache: JoinSharer | None = None,
) -> Links:
    """Find links with ``similarity >= tau`` and ``set_id_a <= set_id_b`` within a collection.

    A set with multiple copies is linked to itself. With ``Banding``, the links are exactly those
    whose sets match in a band, regardless of the join keys used; otherwise all links are returned.
    ``meet_in`` lists blocking expressions on the sets' columns; sets that share none of these
    values need not be compared.

    Searches that differ only in their bands run the same join when they fall back to exact keys.
    That join goes through ``join_cache``, which may return the result of an earlier search.
    """
    sets = collection.sets
    banding = scheme if isinstance(scheme, Banding) else None
    keys, oversized = _choose_scheme(collection, tau, scheme, meet_in)
    log.info(
        "Joining %d sets on %s keys",
        collection.profile.sets,
        type(keys).__name__.lower(),
    )
    run_join = partial(_join_candidates, collection, tau, keys, oversized, meet_in)
    candidates, crowds, bulk = (
        join_cache(run_join) if join_cache and keys is not scheme else run_join()
    )
    links = verify_candidates(candidates, sets, sets, tau, with_bits=True, bulk=bulk)
    if banding and banding is not keys:
        links = links.where(banding.agreeing() > 0)
    links = links.unionByName(self_links(sets))
    crowds = crowds and crowds.under(banding)
    return Links(links if with_bits else links.drop("bits_a", "bits_b"), crowds)


def link_sets(
    collection: Collection,
    tau: float,
    scheme: KeyScheme | None = None,
    meet_in: Sequence[Column | str] = (),
    with_bits: bool = False,
    join_cache: JoinSharer | None = None,
) -> DataFrame:
    """Return the result of ``find_links`` as a single DataFrame."""
    return find_links(collection, tau, scheme, meet_in, with_bits, join_cache).all()


def self_links(sets: DataFrame) -> DataFrame:
    """Build the self links that represent pairs among the copies of each set."""
    return sets.where("copies > 1").select(
        *(
            col(name).alias(name + suffix)
            for suffix in ("_a", "_b")
            for name in sets.columns
        ),
        lit(1.0).alias("similarity"),
        unordered_pair_count(col("copies")).alias("pairs"),
    )


def spanning_edges(collection: Collection, thresholds: Sequence[float]) -> DataFrame:
    """Return ``(tau, src, dst)`` edges that preserve the connected components at each threshold.

    A crowd contributes one edge per member. Without crowds, one search covers all thresholds.
    """
    min_tau, *higher_taus = sorted(map(float, thresholds))
    links = find_links(collection, min_tau)
    if links.crowds is None:
        return (
            links.sparse.withColumn("tau", explode(lit([min_tau, *higher_taus])))
            .where("similarity >= tau AND set_id_a != set_id_b")
            .selectExpr("tau", "set_id_a AS src", "set_id_b AS dst")
        )
    edges = links.spanning().select(lit(min_tau).alias("tau"), "*")
    return (
        edges.union(spanning_edges(collection, higher_taus)) if higher_taus else edges
    )


def closest_links(
    collection: Collection, min_pairs: int, thresholds: Sequence[float]
) -> DataFrame:
    """Return the links at the highest threshold that yields at least ``min_pairs`` molecule pairs.

    Falls back to the lowest threshold. Searches are much cheaper at high thresholds, and are
    skipped entirely if self links already provide enough pairs.
    """
    links = self_links(collection.sets.drop("bits"))
    for tau in sorted(thresholds, reverse=True):
        if links.agg(total("pairs")).first()[0] >= min_pairs:
            break
        links = find_links(collection, tau).stored().all()
    return links


def match_sets(
    queries: Collection,
    library: Collection,
    tau: float,
    meet_in: Sequence[Column | str] = (),
) -> DataFrame:
    """Find all links with ``similarity >= tau`` from ``queries`` (``_a``) to ``library`` (``_b``).

    Join keys are tuned to the queries, which should be the smaller side.
    """
    scheme = CoveringScheme(queries.profile, tau)
    join = parcels.PackedJoin(scheme, queries.profile, tau, meet_in)
    bulk = parcels.should_pack_entries(join.entry_count())
    if bulk:
        candidates = materialize(join.between(queries, library))
    else:
        entries = bucket_entries(library.sets, scheme, meet_in)
        candidates = look_up(queries, entries, scheme, tau, meet_in)
    return verify_candidates(candidates, queries.sets, library.sets, tau, bulk=bulk)


def repeated_matcher(library: Collection, tau: float) -> Matcher:
    """Build a matcher like ``match_sets`` that reuses the library's keys across query batches."""

    @cache
    def build_index() -> tuple[CoveringScheme, DataFrame]:
        scheme = CoveringScheme(library.profile, tau, QUERY_SETS_PER_SEARCH)
        sorted_entries = bucket_entries(library.sets, scheme).sortWithinPartitions(
            "key"
        )
        return scheme, library.keep(f"keys-{scheme.name}", lambda: sorted_entries)

    def match(queries: Collection) -> DataFrame:
        scheme, entries = build_index()
        candidates = look_up(
            queries, filter_by_query_keys(entries, queries, scheme), scheme, tau
        )
        return verify_candidates(candidates, queries.sets, library.sets, tau)

    return match


def filter_by_query_keys(
    entries: DataFrame, queries: Collection, scheme: KeyScheme
) -> DataFrame:
    """Filter key-sorted entries to the keys of ``queries`` if there are few enough to push down."""
    if not 0 < scheme.key_count(queries.profile) <= MAX_PUSHDOWN_KEYS:
        return entries
    keys = bucket_entries(queries.sets, scheme).select("key").collect()
    return entries.where(f"key IN ({', '.join(f'{key}L' for (key,) in keys)})")


def look_up(
    queries: Collection,
    entries: DataFrame,
    scheme: KeyScheme,
    tau: float,
    meet_in: Sequence[Column | str] = (),
) -> DataFrame:
    """Find candidate pairs between ``queries`` and bucket entries generated with ``scheme``.

    Materializing them tells Spark their size, so a small result can be verified without a shuffle.
    """
    query_entries = bucket_entries(queries.sets, scheme, meet_in)
    query_entry_count = scheme.key_count(queries.profile) * max(len(meet_in), 1)
    return materialize(
        buckets.find_candidates_between(
            query_entries, query_entry_count, entries, candidate_join_condition(tau)
        )
    )


def match_raw_rows(
    queries: Collection, raw_df: DataFrame, tau: float, *attributes: str
) -> DataFrame:
    """Match a few queries against raw library rows, returning ``(id_a, id_b, similarity, ...)``.

    One scan finds the candidate ids and a second resolves only those into molecules, so the library
    is neither shuffled nor copied. Its ``attributes`` are returned with the suffix ``_b``.
    """
    scheme = CoveringScheme(queries.profile, tau)
    entries = bucket_entries(
        get_valid_rows(raw_df).withColumnRenamed("id", "set_id"), scheme
    )
    candidates = look_up(queries, entries, scheme, tau)
    molecules = resolve_molecules(
        filter_by_keys(raw_df, candidates.selectExpr("set_id_b AS id")), *attributes
    )
    singletons = molecules.withColumns({"set_id": col("id"), "copies": lit(1)})
    return expand_to_members(
        verify_candidates(candidates, queries.sets, singletons, tau),
        queries.members,
        "_a",
    )
