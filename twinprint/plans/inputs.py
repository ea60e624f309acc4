"""Loaders that read input tables from a data directory and prepare them for the operators."""

from pyspark.sql import DataFrame, SparkSession

from twinprint.errors import MissingModelsError
from twinprint.operators.collection import Collection
from twinprint.operators.minhash import MinHashModel
from twinprint.operators.molecules import resolve_molecules, resolve_distinct_sets
from twinprint.operators.pairs import canonical_pairs
from twinprint.settings import TABLE_COUNTS
from twinprint.sources.store import Store
from twinprint.sources.tables import read_table, table_path


def library_molecules(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Read the reference library as one ``(id, bits, *attributes)`` row per molecule."""
    return resolve_molecules(read_table(spark, data_dir, "fingerprints"), *attributes)


def load_library(spark: SparkSession, data_dir: str, *attributes: str) -> Collection:
    """Load the reference library for jobs that output molecule ids."""
    return Collection(library_molecules(spark, data_dir, *attributes))


def load_library_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Collection:
    """Load the reference library for jobs that need only distinct bit sets and their counts.

    Jobs that share an ``output_dir`` reuse the cached sets until the library's files change.
    """
    store = None
    if output_dir:
        store = get_library_store(Store.open(spark, output_dir), data_dir).folder(
            "library_sets"
        )
    raw_df = read_table(spark, data_dir, "fingerprints")
    library = Collection(resolve_molecules(raw_df), store_molecules=False, store=store)
    library.sets = library.keep("sets", lambda: resolve_distinct_sets(raw_df))
    return library


def get_library_store(output: Store, data_dir: str) -> Store:
    """Return the store under ``output`` for the current version of the library's files."""
    return output.for_input(table_path(data_dir, "fingerprints"))


def load_cached_library(
    output: Store, data_dir: str, *attributes: str
) -> tuple[Collection, Store]:
    """Return the reference library and the store under ``output`` that caches it across runs."""
    store = get_library_store(output, data_dir)
    molecules = library_molecules(output.spark, data_dir, *attributes)
    return (
        Collection(molecules, store=store.for_settings("library", columns=attributes)),
        store,
    )


def load_probes(spark: SparkSession, data_dir: str) -> Collection:
    """Load the query molecules that have a valid fingerprint, using ``probe_id`` as the id."""
    probes = read_table(spark, data_dir, "probes").selectExpr("probe_id AS id", "bits")
    return Collection(resolve_molecules(probes), store_molecules=False)


def distinct_suspect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated flagged pairs, normalized to ``id_a < id_b`` and excluding self-pairs."""
    flagged_pairs = read_table(spark, data_dir, "suspect_pairs")
    return canonical_pairs(flagged_pairs.select("id_a", "id_b")).distinct()


def supplied_models(spark: SparkSession, data_dir: str) -> dict[int, MinHashModel]:
    """Load the standard grid's models from ``hash_models``, keyed by hash table count."""
    table = read_table(spark, data_dir, "hash_models")
    rows = dict(
        table.where(table["nht"].isin(*TABLE_COUNTS))[
            "nht", "rand_coefficients"
        ].collect()
    )
    missing = [nht for nht in TABLE_COUNTS if nht not in rows]
    if missing:
        raise MissingModelsError(missing, table_path(data_dir, "hash_models"))
    return {nht: MinHashModel.from_flat(rows[nht]) for nht in TABLE_COUNTS}


def largest_supplied_model(spark: SparkSession, data_dir: str) -> MinHashModel:
    return supplied_models(spark, data_dir)[max(TABLE_COUNTS)]
