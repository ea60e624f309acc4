"""Jobs that apply and evaluate the supplied MinHash models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, sqrt, struct

from twinprint.functions.bitsets import (
    to_comma_separated,
    jaccard_distance,
    floor_percent,
    with_similarity,
)
from twinprint.functions.counting import unordered_pair_count, safe_divide, total
from twinprint.operators.minhash import Banding, MinHashModel, bucket_sizes
from twinprint.operators.pairs import salted_join_pair_molecules, molecule_pairs
from twinprint.operators.search import link_sets
from twinprint.plans.inputs import (
    distinct_suspect_pairs,
    largest_supplied_model,
    library_molecules,
    load_library,
    load_library_sets,
    supplied_models,
)
from twinprint.settings import REPLICA_THRESHOLD, TABLE_COUNTS
from twinprint.sources.models import ModelStore
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store
from twinprint.sources.tables import create_report_df, union_with_key


def load_or_fit_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    imported: Sequence[int] = (16, 32),
) -> DataFrame:
    """Populate the model store and list each hash table with its bucket count for the library.

    The ``imported`` models come from the ``hash_models`` table; the rest of the grid is fitted.
    """
    store = ModelStore.within(Store.open(spark, output_dir))
    supplied = supplied_models(spark, data_dir)
    store.add(supplied[nht] for nht in imported)
    origins = {nht: "loaded" if store.load(nht) else "fitted" for nht in TABLE_COUNTS}
    models = store.load_or_fit(TABLE_COUNTS)

    table_rows = [
        (nht, table_no, origins[nht], a, b)
        for nht, model in models.items()
        for table_no, (a, b) in enumerate((store.load(nht) or model).coefficients)
    ]
    tables_df = create_report_df(
        spark,
        [(band, *row) for band, row in enumerate(table_rows)],
        "band int, nht bigint, table_no int, origin string, a bigint, b bigint",
    )
    molecules = library_molecules(spark, data_dir).withColumn("copies", lit(1))
    buckets = bucket_sizes(molecules, MinHashModel.joined(models.values())).groupBy(
        "band"
    )
    report = tables_df.join(buckets.agg(F.count("*").alias("buckets")), "band", "left")
    return report.drop("band").fillna(0)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every molecule's MinHash signature for each supplied model."""
    signatures = (
        struct(
            lit(nht).cast("long").alias("nht"), model.signature("bits").alias("hashes")
        )
        for nht, model in supplied_models(spark, data_dir).items()
    )
    signatures_df = library_molecules(spark, data_dir).select(
        "id", inline(array(*signatures))
    )
    return signatures_df.select(
        "id", "nht", to_comma_separated("hashes").alias("signature")
    )


def hot_bucket_report(
    spark: SparkSession, data_dir: str, above_pct: float = 1
) -> DataFrame:
    """List single-hash buckets with over ``above_pct`` percent of the library, which skew joins."""
    molecules = library_molecules(spark, data_dir).withColumn("copies", lit(1))
    buckets = bucket_sizes(molecules, largest_supplied_model(spark, data_dir))
    # A hash table has at most one bucket per bit position, so this window is small at any scale.
    window = Window.partitionBy("band")
    collisions = unordered_pair_count(col("molecules"))
    report = buckets.select(
        col("band").alias("table_no"),
        col("hash_0").cast("long").alias("hash_value"),
        "molecules",
        collisions.alias("collisions"),
        safe_divide(collisions, F.sum(collisions).over(window)).alias(
            "collision_share"
        ),
        (col("molecules") * 100 > F.sum("molecules").over(window) * above_pct).alias(
            "is_hot"
        ),
    )
    return report.where("is_hot").drop("is_hot")


def banded_similarity_join(
    spark: SparkSession,
    data_dir: str,
    band_size: int = 4,
    tau: float = REPLICA_THRESHOLD,
) -> DataFrame:
    """Find near-duplicate pairs that match on all hashes of at least one LSH band."""
    library = load_library(spark, data_dir)
    banding = Banding.consecutive(largest_supplied_model(spark, data_dir), band_size)
    links = link_sets(library, tau, banding, with_bits=True)
    pairs = molecule_pairs(
        links.withColumn("bands_agreeing", banding.agreeing()), library.members
    )
    return pairs.where("bands_agreeing > 0").select(
        "id_a", "id_b", "bands_agreeing", "similarity"
    )


def strict_radius_join(
    spark: SparkSession, data_dir: str, radius: float = 0.2
) -> DataFrame:
    """Find pairs with a shared hash and Jaccard distance < ``radius``, as MLlib's join does.

    Most pairs in any library share at least one of 64 hashes, so using hashes as join keys would be
    quadratic. An exact similarity search followed by a hash comparison gives the same result.
    """
    tau = round(1 - radius, 10)
    library = load_library(spark, data_dir)
    model = largest_supplied_model(spark, data_dir)
    links = link_sets(library, tau, with_bits=True)
    within_radius = links.where((col("similarity") > tau) & (model.agreeing() > 0))
    return molecule_pairs(within_radius, library.members).select(
        "id_a", "id_b", jaccard_distance()
    )


def grid_from_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write the near-duplicate pairs that share a hash under each stored model, without fitting.

    Models are loaded from ``models_dir`` if given, or otherwise imported from ``hash_models``. A
    single exact search is reused, since the models differ only in how they filter its pairs.
    """
    output = Store.open(spark, output_dir)
    store = ModelStore(spark, models_dir) if models_dir else ModelStore.within(output)
    if not models_dir:
        store.add(supplied_models(spark, data_dir).values())
    models = store.load_or_fit(TABLE_COUNTS, fit=False)

    library = load_library(spark, data_dir)
    match_count_cols = {f"in_{nht}": model.agreeing() for nht, model in models.items()}
    links = link_sets(library, REPLICA_THRESHOLD, with_bits=True).withColumns(
        match_count_cols
    )
    pairs = materialize(molecule_pairs(links, library.members))
    pairs_by_nht = {}
    for nht in models:
        count = col(f"in_{nht}").alias("tables_agreeing")
        found = pairs.select("id_a", "id_b", count, jaccard_distance()).where(
            "tables_agreeing > 0"
        )
        pairs_by_nht[nht] = output.table(f"shared_hash_pairs/nht_{nht}").publish(found)
    return union_with_key(pairs_by_nht, "nht", "long")


def banding_tradeoff(
    spark: SparkSession, data_dir: str, band_sizes: Sequence[int] = (1, 2, 4, 8)
) -> DataFrame:
    """Compare LSH band sizes by collision count and recall.

    Collisions are counted from bucket sizes, without generating the candidate pairs.
    """
    library = load_library_sets(spark, data_dir)
    model = largest_supplied_model(spark, data_dir)
    aggs = (
        total("pairs", Banding.consecutive(model, size).agreeing() > 0)
        for size in band_sizes
    )
    links = link_sets(library, REPLICA_THRESHOLD, with_bits=True)
    true_pairs, *found_pairs = links.agg(total("pairs"), *aggs).first()
    stats_by_size = {
        size: bucket_sizes(library.sets, model, size).agg(
            lit(model.tables // size).alias("bands"),
            total(unordered_pair_count(col("molecules"))).alias("collisions"),
            lit(true_pairs).cast("long").alias("true_pairs"),
            lit(count).cast("long").alias("found_pairs"),
        )
        for size, count in zip(band_sizes, found_pairs, strict=True)
    }
    return union_with_key(stats_by_size, "band_size", "int").withColumn(
        "recall", safe_divide("found_pairs", "true_pairs")
    )


def recall_by_similarity(
    spark: SparkSession, data_dir: str, band_size: int = 8
) -> DataFrame:
    """Compare observed and theoretical LSH recall at each similarity level."""
    banding = Banding.consecutive(largest_supplied_model(spark, data_dir), band_size)
    links = link_sets(
        load_library_sets(spark, data_dir), REPLICA_THRESHOLD, with_bits=True
    )
    collision_prob = 1 - (1 - col("similarity") ** band_size) ** len(banding.bands)
    found_pairs = total("pairs", col("bands_agreeing") > 0)
    return (
        links.withColumn("bands_agreeing", banding.agreeing())
        .groupBy(floor_percent(col("similarity")).alias("similarity_pct"))
        .agg(
            F.sum("pairs").alias("true_pairs"),
            found_pairs.alias("found_pairs"),
            (found_pairs / F.sum("pairs")).alias("recall"),
            (F.sum(collision_prob * col("pairs")) / F.sum("pairs")).alias(
                "expected_recall"
            ),
        )
    )


def signature_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each MinHash model's similarity estimation error on the flagged pairs."""
    models = supplied_models(spark, data_dir)
    molecules = materialize(library_molecules(spark, data_dir))
    pairs = with_similarity(
        salted_join_pair_molecules(distinct_suspect_pairs(spark, data_dir), molecules)
    )
    estimates = {nht: model.agreeing() / nht for nht, model in models.items()}
    errors = pairs.withColumns(
        {
            str(nht): F.abs(estimate - col("similarity"))
            for nht, estimate in estimates.items()
        }
    )
    error_metrics = (
        struct(
            lit(nht).cast("long").alias("nht"),
            F.count("*").alias("num_pairs"),
            avg(str(nht)).alias("mean_abs_error"),
            sqrt(avg(F.pow(str(nht), 2))).alias("rms_error"),
            F.max(str(nht)).alias("max_abs_error"),
        )
        for nht in models
    )
    return errors.agg(array(*error_metrics).alias("figures")).select(inline("figures"))
