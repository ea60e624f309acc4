"""Compare synthetic accessibility labels and scores across near duplicates, and impute scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    try_divide,
    when,
)

from twinprint.functions.counting import safe_divide, total
from twinprint.functions.vectorized import with_encoded_bits, with_decoded_bits
from twinprint.operators.collection import (
    Collection,
    expand_to_members,
    with_column_suffix,
)
from twinprint.operators.molecules import EASY, HARD
from twinprint.operators.pairs import aggregate_by_threshold, cross_pairs, reaches
from twinprint.operators.search import find_links, match_sets
from twinprint.sources.scratch import materialize

# Sets with at most this many molecules store their scores inline on their links.
MAX_INLINE_SCORES = 8

# Bin width for a link's running totals over scores, so that bins can be processed in parallel.
SCORE_BIN_WIDTH = 0.01


def agreement(collection: Collection, thresholds: Sequence[float]) -> DataFrame:
    """Compute label agreement and the mean score difference between replicas at each threshold."""
    links = find_links(_with_set_aggregates(collection), min(thresholds)).stored().all()
    pair_count_sql = (
        "if(set_id_a = set_id_b, {0}_a * ({0}_a - 1) DIV 2, {0}_a * {0}_b)".format
    )
    inline_stats = _compare_inline_scores(links).selectExpr(
        "similarity",
        "pairs",
        f"{pair_count_sql('labelled')} AS labelled",
        f"{pair_count_sql('easy')} + {pair_count_sql('hard')} AS agreeing",
        f"{pair_count_sql('scored')} AS scored",
        "gap",
    )
    remaining_stats = _compare_remaining_scores(links, collection.members, "similarity")
    metrics = ("pairs", "labelled", "agreeing", "scored", "gap")
    totals = aggregate_by_threshold(
        inline_stats.unionByName(remaining_stats, allowMissingColumns=True),
        lambda tau: [total(metric, reaches(tau)).alias(metric) for metric in metrics],
        thresholds,
    )
    return totals.select(
        "tau",
        col("pairs").alias("num_pairs"),
        col("labelled").alias("labelled_pairs"),
        col("agreeing").alias("agreeing_pairs"),
        safe_divide("agreeing", "labelled").alias("agreement"),
        try_divide("gap", "scored").alias("mean_score_gap"),
    )


def bit_effects(molecules: DataFrame, tau: float) -> DataFrame:
    """For each ``bit_position``, compare scored replica pairs where only one molecule has the bit.

    A pair is ``harder`` if the molecule with the bit has the higher score, and ``easier`` if it has
    the lower one.
    """
    scored = Collection(molecules.where("sa_score IS NOT NULL"))
    exclusive_bits = {
        f"only_{a}": array_except(f"bits_{a}", f"bits_{b}") for a, b in ("ab", "ba")
    }

    def with_exclusive_bits(links: DataFrame) -> DataFrame:
        return (
            links.where("set_id_a != set_id_b")
            .withColumns(exclusive_bits)
            .drop("bits_a", "bits_b")
        )

    links = find_links(_with_set_aggregates(scored), tau, with_bits=True).stored_as(
        with_exclusive_bits
    )
    inline_stats = _compare_inline_scores(links).selectExpr(
        *exclusive_bits,
        "pairs",
        "higher_a",
        "higher_b",
        "score_sum_a * copies_b AS scores_a",
        "score_sum_b * copies_a AS scores_b",
    )
    remaining_stats = _compare_remaining_scores(links, scored.members, *exclusive_bits)
    side_sql = (
        "named_struct('own_bits', only_{0}, 'harder', higher_{0}, 'easier', higher_{1},"
        " 'with_bit', scores_{0}, 'without_bit', scores_{1})"
    ).format
    return (
        inline_stats.unionByName(remaining_stats, allowMissingColumns=True)
        .selectExpr("pairs", f"inline(array({side_sql(*'ab')}, {side_sql(*'ba')}))")
        .withColumn("bit_position", explode("own_bits"))
        .groupBy("bit_position")
        .agg(
            F.sum("pairs").alias("num_pairs"),
            total("harder").alias("harder_pairs"),
            total("easier").alias("easier_pairs"),
            expr("sum(with_bit) / sum(pairs) AS mean_score_with"),
            expr("sum(without_bit) / sum(pairs) AS mean_score_without"),
        )
    )


def _with_set_aggregates(collection: Collection) -> Collection:
    """Add score and label aggregates to each set to avoid joining links back to molecules."""
    members = collection.members
    label = col("sa_label")
    agg_exprs = [
        count("sa_score").alias("scored"),
        F.sum("sa_score").alias("score_sum"),
    ]
    if "sa_label" in members.columns:
        conditions = {
            "easy": label == EASY,
            "hard": label == HARD,
            "labelled": label.isNotNull(),
        }
        agg_exprs += [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
    inline_score = when(col("copies") <= MAX_INLINE_SCORES, col("sa_score"))
    set_stats = members.groupBy("set_id").agg(
        *agg_exprs, collect_list(inline_score).alias("scores")
    )
    return Collection.of_sets(
        with_decoded_bits(with_encoded_bits(collection.sets).join(set_stats, "set_id"))
    )


def _compare_inline_scores(links: DataFrame) -> DataFrame:
    """Add each link's total absolute score ``gap`` and how often each side has the higher score.

    All three columns are 0 unless both sides have inline scores.
    """
    gaps_sql = "flatten(transform(scores_a, a -> transform(scores_b, b -> a - b)))"
    total_gap_sql = "aggregate(gaps, 0D, (so_far, gap) -> so_far + abs(gap))"
    return links.selectExpr("*", f"{gaps_sql} AS gaps").selectExpr(
        "*",
        f"{total_gap_sql} / if(set_id_a = set_id_b, 2, 1) AS gap",
        "bigint(size(filter(gaps, gap -> gap > 0))) AS higher_a",
        "bigint(size(filter(gaps, gap -> gap < 0))) AS higher_b",
    )


def _compare_remaining_scores(
    links: DataFrame, members: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return partial sums ``(*keep_cols, gap, higher_a, higher_b)`` for links too large to inline.

    To avoid enumerating pairs, each score is added once per lower score on the other side of the
    link and subtracted once per higher score. Running totals provide those counts.
    """
    links = links.where(greatest("copies_a", "copies_b") > MAX_INLINE_SCORES)
    scores = members.dropna(subset=["sa_score"]).groupBy("set_id", "copies", "sa_score")
    scores = scores.agg(F.min("id").alias("id"), count("*").alias("molecules"))
    link_cols = ["set_id_a", "set_id_b", "scored_a", "scored_b"]
    side_sql = "named_struct('set_id', set_id_{0}, 'copies', copies_{0})".format
    sides = links.selectExpr(
        *link_cols,
        *keep_cols,
        f"inline(array_distinct(array({side_sql('a')}, {side_sql('b')})))",
    )
    score_counts = materialize(
        expand_to_members(sides, scores)
        .groupBy(
            *link_cols,
            *keep_cols,
            floor(col("sa_score") / SCORE_BIN_WIDTH).alias("bin"),
            "sa_score",
        )
        .agg(
            *(
                total("molecules", expr(f"set_id = set_id_{side}")).alias(side)
                for side in "ab"
            )
        )
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    bin_window = (
        Window.partitionBy(*link_cols).orderBy("bin").rowsBetween(*preceding_rows)
    )
    score_window = (
        Window.partitionBy(*link_cols, "bin")
        .orderBy("sa_score")
        .rowsBetween(*preceding_rows)
    )
    bin_counts = score_counts.groupBy(*link_cols, "bin").agg(
        *(F.sum(side).alias(side) for side in "ab")
    )
    offset_exprs = (F.sum(side).over(bin_window).alias(f"from_{side}") for side in "ab")
    offsets = bin_counts.select(*link_cols, "bin", *offset_exprs)
    running_totals = score_counts.join(offsets, [*link_cols, "bin"]).withColumns(
        {f"in_{side}": F.sum(side).over(score_window) for side in "ab"}
    )
    lower_minus_higher_sql = "(2 * (from_{0} + in_{0}) + {0} - scored_{0})".format
    return running_totals.fillna(0).selectExpr(
        *keep_cols,
        f"sa_score * (a * {lower_minus_higher_sql('b')} + b * {lower_minus_higher_sql('a')})"
        " / if(set_id_a = set_id_b, 2, 1) AS gap",
        "a * (from_b + in_b) AS higher_a",
        "b * (from_a + in_a) AS higher_b",
    )


def find_label_conflicts(molecules: DataFrame, tau: float) -> DataFrame:
    """Return ``(easy_id, hard_id, similarity, score_gap)`` for replicas with opposite labels."""
    easy = Collection(molecules.where(col("sa_label") == EASY), store_molecules=False)
    hard = Collection(molecules.where(col("sa_label") == HARD), store_molecules=False)
    return cross_pairs(
        match_sets(hard, easy, tau), hard.members, easy.members
    ).selectExpr(
        "id_b AS easy_id",
        "id_a AS hard_id",
        "similarity",
        "sa_score_a - sa_score_b AS score_gap",
    )


def impute_missing_scores(molecules: DataFrame, tau: float) -> DataFrame:
    """Return ``(id, scored_replicas, filled_score)`` for each molecule without a score.

    The imputed value is its replicas' similarity-weighted mean score, or null if none has a score.
    """
    unscored = Collection(molecules.where("sa_score IS NULL"), store_molecules=False)
    scored = Collection(molecules.where("sa_score IS NOT NULL"), store_molecules=False)
    score_sums = scored.members.groupBy("set_id").agg(
        F.sum("sa_score").alias("score_sum")
    )
    imputed = (
        match_sets(unscored, scored, tau)
        .join(with_column_suffix(score_sums, "_b"), "set_id_b")
        .groupBy(col("set_id_a").alias("set_id"))
        .agg(
            F.sum("copies_b").alias("scored_replicas"),
            expr("sum(similarity * score_sum_b) / sum(similarity * copies_b)").alias(
                "fill"
            ),
        )
    )
    return expand_to_members(
        unscored.sets.join(imputed, "set_id", "left"), unscored.members
    ).selectExpr(
        "id", "coalesce(scored_replicas, 0) AS scored_replicas", "fill AS filled_score"
    )
