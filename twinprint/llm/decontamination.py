"""Detect benchmark contamination in training documents, allowing word substitutions. Spark SQL only.

A single substitution breaks a contiguous n-gram. A spaced seed hashes only the positions marked
``#`` in its mask, and a few masks together detect every overlap within the substitution limit
(Kucherov, Noé and Roytberg, 2005). Document seeds are joined with benchmark seeds, and each
match is verified word by word along its alignment.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bit_or,
    broadcast,
    col,
    count_distinct,
    explode,
    explode_outer,
    expr,
    get,
    least,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from twinprint.errors import InputError
from twinprint.llm.documents import nest_row, unnest_row
from twinprint.operators.skew import salted_join
from twinprint.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    Attributes:
        window, substitutions: an overlap is ``window - substitutions`` matching words within
            ``window`` aligned positions. Masks that could miss an overlap are rejected.
        min_item_words: shorter items are ignored as common phrases. Items that meet this minimum
            but are too short for the overlap rule must match in full.
        filter_cells: number of 64-bit cells in the Bloom filter that drops most seeds before the
            shuffle. The filter is broadcast; a million cells handle about ten million seeds.
    """

    masks: tuple[str, ...] = ("##-###", "##-#----##")
    window: int = 14
    substitutions: int = 3
    min_item_words: int = 8
    filter_cells: int = 1 << 20

    def __post_init__(self):
        if not all(mask[:1] == mask[-1:] == "#" for mask in self.masks):
            raise InputError("A mask must begin and end with #")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in placements):
                raise InputError(
                    f"The masks miss an overlap with substitutions at {replaced}"
                )
        if self.min_item_words < min(map(len, self.masks)):
            raise InputError("The masks are longer than the shortest item")

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [i for i, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find overlaps between ``docs`` ``(doc_id, text)`` and ``benchmark`` ``(item_id, text)``.

    Text is tokenized into lowercase runs of letters and digits. Returns one row per document, item
    and alignment: ``doc_id``, ``text_hash``, ``item_id``, the zero-based ``first_word`` and
    ``last_word`` of the overlap in the document, and its ``matched_words`` count.

    Null and empty texts never match. Items with the same words are deduplicated, keeping the lowest
    id. Duplicate rows also count once, and ``text_hash`` distinguishes different texts with the
    same id or a null id. Other columns are ignored, and empty input produces an empty result.
    """
    items = benchmark.groupBy(_tokenize("text").alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = items.where(size("words") >= seeds.min_item_words)
    items = materialize(items.withColumn("item", xxhash64("words")))
    texts = docs.select(_identity().alias("document"), "text")

    alignments = materialize(_find_seed_matches(texts, items, seeds))
    candidate_keys, _ = materialize_with_count(alignments.select("document").distinct())
    candidates = texts.join(candidate_keys, "document", "left_semi").dropDuplicates(
        ["document"]
    )
    # A sort-merge join tokenizes each document once, regardless of how many alignments it has.
    tokenized = candidates.select("document", _tokenize("text").alias("own")).hint(
        "merge"
    )
    aligned = salted_join(alignments, items, "item", "document").join(
        tokenized, "document"
    )
    return _verify(aligned, seeds)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, the number of overlapping items ``n_items``, and ``matched_words``.

    ``matched_words`` comes from the longest overlap. All rows are preserved, and each is evaluated
    on its own text as described in ``find_overlaps``.
    """
    overlaps = find_overlaps(docs, benchmark, seeds)
    overlap_stats, _ = materialize_with_count(
        overlaps.groupBy(struct("doc_id", "text_hash").alias("document")).agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    joined = nest_row(docs, _identity().alias("document")).join(
        overlap_stats, "document", "left"
    )
    filled = joined.fillna(0, ["n_items", "matched_words"])
    flagged = filled.withColumn("contaminated", col("n_items") > 0)
    return unnest_row(flagged, "contaminated", "n_items", "matched_words")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap with any benchmark item, preserving all input columns."""
    flagged = flag_contaminated(nest_row(docs, "doc_id", "text"), benchmark, seeds)
    return unnest_row(flagged.where("NOT contaminated"))


def _identity() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _with_seeds(tokenized: DataFrame, key: str, seeds: SpacedSeeds) -> DataFrame:
    """Return ``(key, position, seed)`` for each mask and position in ``words`` where it fits."""

    def hash_seed(mask_idx: int, offsets: list[int]) -> Column:
        in_bounds = col("position") + offsets[-1] < size("words")
        words = (get("words", col("position") + offset) for offset in offsets)
        return when(in_bounds, xxhash64(lit(mask_idx), *words))

    # An outer explode avoids the inferred non-empty filter, which would tokenize the text again.
    positions = tokenized.select(
        key, "words", posexplode_outer("words").alias("position", "word")
    )
    hashes = array(*(hash_seed(i, offsets) for i, offsets in enumerate(seeds.offsets)))
    exploded = positions.select(key, "position", explode_outer(hashes).alias("seed"))
    return exploded.where("seed IS NOT NULL")


def _find_seed_matches(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return distinct ``(document, item, shift)``; item word i maps to document word i + shift."""
    item_seeds = materialize(_with_seeds(items, "item", seeds)).withColumnRenamed(
        "position", "place"
    )
    cell = pmod(shiftright("seed", 24), lit(seeds.filter_cells)).alias("cell")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = item_seeds.groupBy(cell).agg(bit_or(bits).alias("bits"))

    doc_seeds = _with_seeds(
        texts.withColumn("words", _tokenize("text")), "document", seeds
    )
    probed = doc_seeds.select("*", cell).join(broadcast(bloom_filter), "cell")
    candidates = materialize(
        probed.where(col("bits").bitwiseAND(bits) == bits).drop("cell", "bits")
    )
    matches = salted_join(
        candidates, item_seeds, "seed", struct("document", "position")
    )
    return matches.select(
        "document", "item", expr("position - place AS shift")
    ).distinct()


def _verify(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep alignments that have enough matching words within one window."""
    shift = col("shift")
    matches = transform(
        "words", lambda word, i: when(word == get("own", i + shift), i + shift)
    )
    min_matches = least(size("words"), lit(seeds.window - seeds.substitutions))
    # Explode a single-element array so Spark does not re-evaluate the expression for each use.
    match_positions = explode(array(array_compact(matches))).alias("equal")
    compared = aligned.select(
        "document.*", "item_id", min_matches.alias("needed"), match_positions
    )

    def get_window_start(position: Column, i: Column) -> Column:
        return when(get("equal", i + col("needed") - 1) - position < seeds.window, i)

    starts = transform("equal", get_window_start)
    bounds = {"first": array_min(starts), "last": array_max(starts) + col("needed") - 1}
    overlaps = compared.withColumns(bounds).dropna(subset="first")
    return overlaps.select(
        "doc_id",
        "text_hash",
        "item_id",
        get("equal", "first").cast("long").alias("first_word"),
        get("equal", "last").cast("long").alias("last_word"),
        expr("bigint(last - first + 1) AS matched_words"),
    )
