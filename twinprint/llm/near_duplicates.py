"""Near-duplicate document detection using a Chosen Path set similarity join.

1. Sketch each text without a shuffle, then deduplicate identical shingle sets.
2. Partition the sets that share a node into blocks, keyed by each set's largest node. Compute exact
   similarities within each block, including that node's most central member (the hub). This
   connects most groups, even very large ones, in linear time.
3. Expand the trees below nodes that still span multiple components (``chosen_paths``). Verify the
   resulting candidates by exact similarity as well, one pair of blocks at a time.

Candidate pairs are never materialized: each task emits only the edges needed to connect its sets.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from twinprint.llm.chosen_paths import ChosenPaths, candidates, with_root_nodes
from twinprint.llm.documents import nest_row, deduplicate_by_doc_id, unnest_row
from twinprint.llm.words import Runs, Words, mix64, map_text_slices
from twinprint.operators.graphs import connected_components
from twinprint.operators.skew import salted_join
from twinprint.sources.scratch import lookup_table, materialize, materialize_with_count

SHINGLE_WORDS = 5

# Target number of shingles per block. Each set counts as at least 1/256 of this budget.
BLOCK_SHINGLES = 512_000

# Number of incidence matrix cells processed per chunk when counting a tile's intersections.
MATRIX_CELLS = 1 << 22


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: ChosenPaths = ChosenPaths(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each document in ``docs``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after splitting
    on ASCII whitespace and lowercasing A-Z; a shorter text is a single shingle. Shingles are compared
    by 64-bit hash. Documents are linked if their exact Jaccard similarity meets the threshold in
    ``search``. ``component_id`` is the minimum id in the connected component, and that document is
    marked ``kept``.

    Documents with no words or a null text are never linked. Neither are rows with a null id, which
    are kept with a null component. Rows that share an id are deduplicated, keeping the minimum text.
    Ids may be numbers or strings. Other columns are ignored, and empty input gives an empty result.
    """
    return _find_duplicate_groups(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), shingle_words, search
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: ChosenPaths = ChosenPaths(),
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    groups = _find_duplicate_groups(
        docs.select("doc_id", "text"), shingle_words, search
    )
    duplicate_ids = lookup_table(groups.where("NOT kept").select("doc_id"))
    if duplicate_ids is None:
        return docs
    return unnest_row(
        nest_row(docs, "doc_id").join(duplicate_ids, "doc_id", "left_anti")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Runs:
    return Words.of(pc.ascii_lower(texts)).hashes().shingles(shingle_words).tally()[0]


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, search: ChosenPaths
) -> DataFrame:
    """Compute ``near_duplicate_groups`` for ``(doc_id, text)`` rows with unique ids."""
    sketches = materialize(_compute_sketches(docs, shingle_words, search))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = valid_sketches.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("id"),
        count("*").alias("count"),
        first("signature").alias("signature"),
    )
    sets = materialize(sets)
    groups = sets.join(
        _find_components(sets, docs, shingle_words, search), "id", "left"
    )
    groups = groups.where("count > 1 OR least IS NOT NULL")
    groups = groups.select("digest", coalesce("least", "id").alias("least"))
    assignments = salted_join(
        sketches.drop("signature"), groups, "digest", "doc_id", "left"
    )
    component = when(col("doc_id").isNotNull(), coalesce("least", "doc_id"))
    is_canonical = component.eqNullSafe(col("doc_id")).alias("kept")
    return assignments.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_canonical
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, search: ChosenPaths
) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set digest and signature."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        sums = [
            sets.reduce(np.add, hashes, np.uint64)
            for hashes in (sets.values, mix64(sets.values))
        ]
        digests = pa.array(
            [row.tobytes() for row in np.stack(sums, axis=1)], pa.binary()
        )
        columns = sets.counts, digests, search.signatures(sets)
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    sketch_col = map_text_slices(
        sketch_batch, "n_shingles long, digest binary, signature binary", col("text")
    )
    return docs.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _find_components(
    sets: DataFrame, docs: DataFrame, shingle_words: int, search: ChosenPaths
) -> DataFrame:
    """Return ``(id, least)`` for each linked set, where ``least`` is its component's minimum id."""
    members = materialize(_find_shared_roots(sets, search))
    assignments = materialize(_assign_blocks(members))
    candidate_ids, _ = materialize_with_count(assignments.select("id"))
    texts = materialize(docs.toDF("id", "text").join(candidate_ids, "id", "left_semi"))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile_sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
        return _spanning_edges(tile["id"], _similarity_mask(tile_sets, search.percent))

    def verify_candidates(tile_members: DataFrame) -> DataFrame:
        with_texts = salted_join(tile_members, texts, "id", "tile")
        schema = texts.selectExpr("id AS src", "id AS dst").schema
        return with_texts.groupBy("tile").applyInArrow(find_tile_edges, schema)

    with_hubs = assignments.selectExpr(
        "block AS tile", "explode(array(id, hub)) AS id"
    ).distinct()
    labels = connected_components(verify_candidates(with_hubs)).toDF("id", "label")
    points = assignments["id", "block"].join(
        sets["id", "n_shingles", "signature"], "id"
    )
    points = points.join(labels, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )
    candidates_df = candidates(search, members["node", "id"], materialize(points))
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    new_edges = materialize(
        verify_candidates(materialize(candidates_df.select(tile.alias("tile"), "id")))
    )
    if not new_edges.isEmpty():
        labels = connected_components(new_edges.union(labels)).toDF("id", "label")
    components = labels.groupBy("label").agg(
        F.min("id").alias("least"), count("*").alias("count")
    )
    return salted_join(labels, components, "label", "id", sizes=components).select(
        "id", "least"
    )


def _find_shared_roots(sets: DataFrame, search: ChosenPaths) -> DataFrame:
    """Return the members of root nodes with multiple sets, with each set's largest node as ``home``.

    ``centrality`` is the total size of a set's shared nodes across all trees. It is highest for the
    original of many edited copies.
    """
    members = with_root_nodes(search, sets["id", "n_shingles", "signature"])
    shared_nodes = materialize(members.groupBy("node").count().where("count > 1"))
    id_window = Window.partitionBy("id")
    return salted_join(members, shared_nodes, "node", "id", sizes=shared_nodes).select(
        "node",
        "id",
        "n_shingles",
        F.sum("count").over(id_window).alias("centrality"),
        F.max(struct("count", "node")).over(id_window)["node"].alias("home"),
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each set to a size-bounded block of its ``home`` node.

    Returns ``(id, block, hub)``, where ``hub`` is the node's most central set.
    """
    is_home_node = col("node") == col("home")
    total_shingles = F.sum(
        when(is_home_node, greatest("n_shingles", lit(BLOCK_SHINGLES // 256)))
    )
    nodes = members.groupBy("node").agg(
        count_if(is_home_node).alias("count"),
        ceil(total_shingles / BLOCK_SHINGLES).alias("blocks"),
        F.max(struct("centrality", "id"))["id"].alias("hub"),
    )
    home_members = members.where(is_home_node).select("node", "id")
    block = xxhash64("node", pmod(xxhash64("id"), "blocks")).alias("block")
    return salted_join(home_members, nodes.where("count > 0"), "node", "id").select(
        "id", block, "hub"
    )


def _similarity_mask(sets: Runs, percent: int) -> np.ndarray:
    """Return a mask of set pairs that meet the Jaccard threshold, via an incidence matrix product."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    equals_prev = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = equals_prev[:-1] | equals_prev[1:]
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(~equals_prev[:-1][is_shared]) - 1
    n_sets = len(sets.counts)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    width = max(1, MATRIX_CELLS // n_sets)
    for offset in range(0, columns.max(initial=-1) + 1, width):
        start, stop = np.searchsorted(columns, [offset, offset + width])
        incidence = np.zeros((n_sets, columns[stop - 1] - offset + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return 100 * intersections >= percent * (
        sets.counts[:, None] + sets.counts - intersections
    )


def _spanning_edges(ids: pa.ChunkedArray, adjacency: np.ndarray) -> pa.Table:
    """Return an edge from each connected set to the first set of its component within the tile."""
    labels = np.arange(len(ids))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            has_parent = labels != np.arange(len(ids))
            return pa.table(
                {"src": ids.filter(has_parent), "dst": ids.take(labels[has_parent])}
            )
        labels = min_labels[min_labels]
