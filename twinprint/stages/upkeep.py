"""A persisted, updatable library with incrementally refreshed materialized views."""

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from twinprint.operators import changes
from twinprint.operators.collection import Collection
from twinprint.operators.families import cluster_molecules
from twinprint.operators.pairs import molecule_pairs
from twinprint.operators.search import link_sets
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store, Table


def _read_source_digest(ledger: DataFrame) -> str | None:
    row = ledger.select("base_stamp").first()
    return row and row[0]


class LibraryView:
    """A materialized view of the library, keyed by the ledger version it reflects.

    That version identifies the pending changes, even after an interrupted run or several merges
    without a refresh. A full build runs only the first time the view is opened.

    Args:
        ledger: the library's ledger table.
        store: the view's dedicated store.
        value_col: the view's only non-key column.
        build_fn: computes the full view from all molecules.
        diff_fn: computes a diff from the view's rows, the changed molecules and all molecules.
    """

    def __init__(
        self,
        ledger: Table,
        store: Store,
        value_col: str,
        build_fn: Callable[[Collection], DataFrame],
        diff_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    ):
        self._ledger = ledger
        self._store = store
        self._value = value_col
        self._differ = diff_fn
        if self._reflected_version() is None:
            molecules = changes.current_molecules(ledger.read()).select("id", "bits")
            library = Collection(molecules, store_molecules=False)
            self._table(ledger.current()).publish(build_fn(library))

    def read(self) -> DataFrame:
        return self._table(self._reflected_version()).read()

    def refresh(self) -> DataFrame:
        """Apply pending library changes and return the changed keys with old and new values."""
        view_version = self._reflected_version()
        current_version = self._ledger.current()
        before = self._ledger.read(view_version)
        after = self._ledger.read(current_version)
        is_rebased = _read_source_digest(before) != _read_source_digest(after)
        view_df = self.read()
        changed_df = changes.changed_molecules(before, after, is_rebased)
        diff_df = materialize(
            self._differ(view_df, changed_df, changes.current_molecules(after))
        )
        if current_version != view_version:
            updated_df = changes.apply_differences(view_df, diff_df, self._value)
            self._table(current_version).publish(updated_df)
        return diff_df

    def _table(self, ledger_version: str) -> Table:
        return self._store.table(f"as_of_{posixpath.basename(ledger_version)}")

    def _reflected_version(self) -> str | None:
        newest_first = reversed(self._ledger.versions())
        committed = (
            version for version in newest_first if self._table(version).is_finished()
        )
        return next(committed, None)


class IncrementalLibrary:
    """A library persisted in ``store``: ``base_molecules`` plus all merged changes.

    ``source_digest`` identifies the version of the base data and is recorded in the ledger. If it
    differs from the recorded digest, the merged changes are reapplied to the current base data.
    """

    def __init__(
        self, store: Store, base_molecules: DataFrame, source_digest: str = ""
    ):
        self._store, self._stamp = store, source_digest
        self._ledger = store.table("ledger")
        if not self._ledger.is_finished():
            self._publish(changes.init_ledger(base_molecules))
        elif _read_source_digest(self._ledger.read()) != source_digest:
            self._publish(changes.rebase(self._ledger.read(), base_molecules))

    def molecules(self) -> DataFrame:
        return changes.current_molecules(self._ledger.read())

    def merge(self, submissions: DataFrame) -> None:
        """Apply submissions atomically. Readers see the previous version until the commit."""
        self._publish(changes.merge_submissions(self._ledger.read(), submissions))

    def _publish(self, ledger: DataFrame) -> None:
        self._ledger.publish(ledger.withColumn("base_stamp", lit(self._stamp)))

    def pair_view(self, tau: float) -> LibraryView:
        """Return the materialized view of pairs ``(id_a, id_b, similarity)`` at ``tau``."""
        return LibraryView(
            self._ledger,
            self._store.for_settings("pairs", tau=tau),
            "similarity",
            lambda library: molecule_pairs(link_sets(library, tau), library.members),
            partial(changes.pair_changes, tau=tau),
        )

    def cluster_view(self, tau: float) -> LibraryView:
        """Return the materialized view of clusters ``(id, cluster_id)`` at ``tau``."""
        return LibraryView(
            self._ledger,
            self._store.for_settings("clusters", tau=tau),
            "cluster_id",
            lambda library: cluster_molecules(library, tau).drop("cluster_size"),
            partial(changes.cluster_changes, tau=tau),
        )
