"""A persisted MinHash index of the library for repeated nearest-neighbor searches."""

from pyspark.sql import DataFrame

from twinprint.operators.buckets import bucket_entries, verify_candidates
from twinprint.operators.collection import Collection
from twinprint.operators.minhash import Banding, MinHashModel
from twinprint.operators.neighbors import top_matches_per_query, neighbor_banding
from twinprint.operators.search import look_up, filter_by_query_keys
from twinprint.sources.store import Store
from twinprint.sources.tables import create_report_df

BANDING_SCHEMA = "coefficients array<int>, bands array<array<int>>"


class SearchIndex:
    """A nearest-neighbor index for matches with a similarity of at least ``floor``.

    The index consists of the LSH banding used to generate bucket keys and the library's bucket
    entries sorted by key. Any part missing from ``store`` is built on initialization.
    """

    def __init__(self, store: Store, library: Collection, floor: float):
        def build_banding_df() -> DataFrame:
            banding = neighbor_banding(store.spark, floor)
            return create_report_df(
                store.spark, [[banding.model.flat(), banding.bands]], BANDING_SCHEMA
            )

        def build_sorted_entries() -> DataFrame:
            return bucket_entries(library.sets, self._banding).orderBy("key", "set_id")

        self._library, self._floor = library, floor
        index_store = store.for_settings("index", floor=floor)
        coefficients, bands = (
            index_store.table("banding").obtain(build_banding_df).first()
        )
        self._banding = Banding(
            MinHashModel.from_flat(coefficients), tuple(map(tuple, bands))
        )
        self._entries = index_store.table("entries").obtain(build_sorted_entries)

    def search(self, queries: Collection, top_k: int) -> DataFrame:
        """Return up to ``top_k`` matches per query as ``(id_a, rank, id_b, similarity)``."""
        entries = filter_by_query_keys(self._entries, queries, self._banding)
        candidates = look_up(queries, entries, self._banding, self._floor)
        links = verify_candidates(
            candidates, queries.sets, self._library.sets, self._floor
        )
        return top_matches_per_query(links, queries, self._library, top_k)
