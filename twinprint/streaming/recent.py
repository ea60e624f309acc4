"""Find near replicas submitted within a day of each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, unix_micros

from twinprint.operators.collection import Collection
from twinprint.operators.pairs import cross_pairs
from twinprint.operators.search import link_sets, match_sets
from twinprint.operators.skew import salted_join
from twinprint.sources.scratch import materialize
from twinprint.streaming.feed import MICROS_PER_DAY
from twinprint.streaming.sinks import DayTable

HISTORY_SCHEMA = "submission_id bigint, id bigint, submitted_at timestamp, lab string, bits array<int>, day date"
RECENT_PAIRS_SCHEMA = (
    "submission_a bigint, submission_b bigint, similarity double, same_lab boolean"
)


def new_recent_pairs(
    batch_df: DataFrame, history: DayTable, batch_id: int, tau: float
) -> DataFrame:
    """Return near-replica pairs within a batch and between it and earlier batches.

    Each submission is bucketed under its own day and the next, so it is compared only with
    submissions from the same or adjacent days. Only those days of the history are read, and
    late messages are matched by event time.
    """
    day_buckets = ["day", date_add("day", 1)]
    incoming = _build_daily_collection(batch_df)
    incoming_groups = _SubmissionGroups(incoming)
    batch_links = link_sets(incoming, tau, meet_in=day_buckets)
    pairs = _submission_pairs(batch_links, incoming_groups, incoming_groups)

    lookup_days = batch_df.selectExpr("explode(array(day - 1, day, day + 1)) AS day")
    history_df = history.read(lookup_days, before=batch_id)
    if history_df.isEmpty():
        return pairs
    previous = _build_daily_collection(materialize(history_df))
    history_links = match_sets(incoming, previous, tau, meet_in=day_buckets)
    return pairs.unionByName(
        _submission_pairs(history_links, incoming_groups, _SubmissionGroups(previous))
    )


def _build_daily_collection(submissions: DataFrame) -> Collection:
    keyed_df = submissions.withColumnRenamed("id", "molecule").withColumnRenamed(
        "submission_id", "id"
    )
    return Collection(keyed_df, by=["day"], store_molecules=False)


class _SubmissionGroups:
    """Submissions grouped by bit set, day and molecule id.

    A control compound resubmitted many times under one id forms a single group. Its submissions
    never pair with each other, so they are pruned at the group level instead of pairwise.
    """

    def __init__(self, collection: Collection):
        grouped = collection.members.groupBy("set_id", "copies", "molecule")
        self.rows = materialize(
            grouped.agg(F.min("id").alias("id"), count("*").alias("sent"))
        )
        groups = self.rows.selectExpr("set_id", "molecule", "id AS sender", "sent")
        join_keys = ["set_id", "molecule"]
        group_sizes = groups.withColumnRenamed("sent", "count")
        group_members = salted_join(
            collection.members, groups, join_keys, "id", sizes=group_sizes
        )
        self.submissions = group_members.selectExpr(
            "id", "sender AS set_id", "sent AS copies", "submitted_at", "lab"
        )


def _submission_pairs(
    links: DataFrame, left: _SubmissionGroups, right: _SubmissionGroups
) -> DataFrame:
    group_links = (
        cross_pairs(links, left.rows, right.rows)
        .where("molecule_a != molecule_b AND (set_id_a != set_id_b OR id_a < id_b)")
        .select("id_a", "sent_a", "id_b", "sent_b", "similarity")
        .toDF("set_id_a", "copies_a", "set_id_b", "copies_b", "similarity")
    )
    pairs = cross_pairs(group_links, left.submissions, right.submissions)
    time_diff_micros = F.abs(
        unix_micros("submitted_at_a") - unix_micros("submitted_at_b")
    )
    return pairs.where(time_diff_micros <= MICROS_PER_DAY).selectExpr(
        "least(id_a, id_b) AS submission_a",
        "greatest(id_a, id_b) AS submission_b",
        "similarity",
        "coalesce(lab_a = lab_b, false) AS same_lab",
    )
