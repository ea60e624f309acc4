"""Rows that sit on the edge of some rule. All are made up for the tests, the broken ones too."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# A hot fingerprint shared by a third of all IDs, and a chain whose neighbors have similarity 19/21.
HOT_SET = list(range(1000, 1040))
HOT_IDS = range(1000, 1330)
CHAIN_IDS = range(200, 240)

MIDNIGHT = datetime(2024, 3, 10, tzinfo=UTC)
HEADER = "nht,tau,num_pairs,runtime_sec,shuffle_read_bytes,shuffle_write_bytes"


def span(start: int, size: int) -> list[int]:
    return list(range(start, start + size))


def fingerprints() -> list[dict]:
    def row(molecule_id, bits, smiles="C", score=2.0, label=0, scaffold="c1ccccc1"):
        columns = ("id", "bits", "smiles", "sa_score", "sa_label", "scaffold")
        return dict(
            zip(
                columns,
                (molecule_id, bits, smiles, score, label, scaffold),
                strict=True,
            )
        )

    at_thresholds = [
        *(row(1, span(0, 20)), row(2, span(0, 16), label=1, scaffold="")),
        *(
            row(3, span(100, 20), score=None),
            row(4, span(100, 18), label=1, scaffold="C1CC1"),
        ),
        *(row(5, span(200, 40), score=10.0), row(6, span(200, 38), score=1.0, label=1)),
        *(row(7, span(250, 19)), row(8, span(250, 15))),
    ]
    duplicate_ids = [
        row(9, span(301, 20), "A"),
        row(9, span(300, 20), None, math.nan, 7, None),
        row(9, span(300, 20), "\U0001f600", 11.0, 1, "\U0001f600"),
        row(9, span(300, 20)[::-1] + [300, None, -1, 2048], "Ａ", 3.0, None, "Ａ"),
        row(9, [], ""),
        *[row(10, span(300, 19), None, -1.0, None, None)] * 50,
    ]
    invalid = [
        row(None, span(0, 20)),
        row(11, None),
        row(12, []),
        row(13, [None, -5, 4096]),
    ]
    extremes = [
        *(row(LONG_MIN, span(0, 2048), " C"), row(LONG_MAX, span(0, 1639), "C ")),
        *(
            row(-1, [2047], ""),
            row(0, [2047], "c"),
            row(14, [0]),
            row(15, span(0, 1638)),
        ),
        # These two strings have a CRC-32 collision.
        *(row(16, span(400, 5), "plumless"), row(17, span(400, 4), "buckeroo")),
    ]
    # Permute the IDs so that the minimum ID is not at either end of the chain.
    chain = [
        row(CHAIN_IDS[(7 * step + 3) % 40], span(500 + step, 20)) for step in range(40)
    ]
    scaffolds = ("c1ccccc1", "c1ccncc1", "", None)
    labels = (0, 1, None)
    scores = {n: 1 + n % 89 / 10 for n in HOT_IDS if n % 11}
    hot_rows = [
        row(n, HOT_SET, f"C{n % 5}", scores.get(n), labels[n % 3], scaffolds[n % 4])
        for n in HOT_IDS
    ]
    analogues = [
        row(
            900 + n,
            [*HOT_SET[n % 4 :], 1100 + n],
            "N",
            1 + n / 7,
            n % 2,
            scaffolds[n % 3],
        )
        for n in range(24)
    ]
    return (
        at_thresholds
        + duplicate_ids
        + invalid
        + extremes
        + chain
        + hot_rows
        + analogues
    )


def molecules() -> list[dict]:
    def row(smiles, bits, **overrides):
        zeros = {f"bit_{bit}": 0 for bit in range(2048)}
        return {
            "smiles": smiles,
            **zeros,
            **{f"bit_{bit}": 1 for bit in bits},
            **overrides,
        }

    return [
        *(
            row("", span(0, 20)),
            row(" ", span(0, 16)),
            row(" ", span(1, 16)),
            row(None, [5]),
        ),
        *(row("zero", []), row("gap", [3], bit_2047=None), row(None, [], bit_0=None)),
        row("counts", span(100, 18), bit_118=2, bit_119=-1),
        *(row("C" * n, HOT_SET[n % 3 :]) for n in range(1, 80)),
    ]


def submissions() -> list[dict]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    messages = [
        # Gaps of exactly one day, and of one day plus a microsecond.
        (21, MIDNIGHT - microsecond, "north", False, span(700, 20)),
        (22, MIDNIGHT - microsecond + day, "north", None, span(700, 16)),
        (23, MIDNIGHT + day, "North", False, span(700, 20)),
        (24, MIDNIGHT, None, False, span(700, 20)[::-1] + [None, 5000]),
        (25, MIDNIGHT, "", False, span(700, 18)),
        # Split the chain, link two molecules through a new one, and withdraw the minimum hot ID.
        (CHAIN_IDS[23], MIDNIGHT, "north", True, None),
        (26, MIDNIGHT, "north", False, span(0, 18)),
        (27, MIDNIGHT, "north", False, span(0, 17)),
        (HOT_IDS[0], MIDNIGHT, "north", True, HOT_SET),
        # Tied timestamps, null timestamps, and an empty update that must be ignored.
        (3, MIDNIGHT, "south", True, None),
        (3, MIDNIGHT, "south", False, span(100, 19)),
        (3, None, "south", True, None),
        (3, MIDNIGHT + day, "south", False, []),
        (5, None, "south", False, span(200, 40)),
        (None, MIDNIGHT, "south", False, span(200, 40)),
        (None, MIDNIGHT, "south", True, None),
        (28, datetime(1969, 12, 31, 23, tzinfo=UTC), "south", False, [0]),
        (29, MIDNIGHT, "south", True, None),
        *(
            (HOT_IDS[1 + n % 3], MIDNIGHT + n * day / 7, "qc", False, HOT_SET)
            for n in range(40)
        ),
    ]
    columns = ("id", "submitted_at", "lab", "withdrawn", "bits")
    rows = [
        {
            "submission_id": n,
            "received_at": MIDNIGHT,
            **dict(zip(columns, message, strict=True)),
        }
        for n, message in enumerate(messages, start=-100)
    ]
    return rows + rows[::3]


def suspect_pairs() -> list[dict]:
    flagged_pairs = [
        *((1, 2, "edge"), (2, 1, "edge"), (2, 1, "Edge"), (4, 3, None), (7, 8, "edge")),
        *(
            (5, None, "void"),
            (6, 6, "void"),
            (11, 12, "void"),
            (LONG_MAX, LONG_MIN, ""),
        ),
        *((HOT_IDS[5], other_id, "edge") for other_id in range(890, 1050)),
    ]
    return [{"id_a": a, "id_b": b, "screen": screen} for a, b, screen in flagged_pairs]


def probes() -> list[dict]:
    bit_sets = [
        HOT_SET,
        HOT_SET[::-1],
        HOT_SET[:32],
        span(0, 2048),
        [2047],
        [None, 9999],
    ]
    return [{"probe_id": -n, "bits": bits} for n, bits in enumerate(bit_sets, start=1)]


def metric_lines() -> list[dict]:
    invalid_numbers = ("-1", " 1", "1.0", "1\n", "١", "1" * 19, "")
    files = [
        (
            ' "odd", folder\\\n',
            [HEADER, "16,0.8,1,2,,", "016,0.80,3,4.5,6,7", "16,0.8,9"],
        ),
        (
            "",
            [
                HEADER,
                "16,0.9,1,2,3,4",
                *(f"16,0.9,{value},2,3,4" for value in invalid_numbers),
            ],
        ),
        (
            "a",
            [
                HEADER,
                "16,.9,1,2,3,4",
                "16,1.,1,2,3,4",
                "16,1e0,1,2,3,4",
                "16,1,1,2,3,4,",
            ],
        ),
        ("a", [",".join(HEADER.split(",")[::-1]), f"{'9' * 18},,0,5,1,32"]),
        ("a", [HEADER + ",tau", "16,0.8,1,2,3,4"]),
        ("a", [HEADER.upper(), "16,0.8,1,2,3,4"]),
        ("a", [None, HEADER, "16,0.8,1,2,3,4"]),
    ]
    return 2 * [
        {"run_id": -run, "line_no": line_no, "folder": folder, "line": line}
        for run, (folder, lines) in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def run_events() -> list[dict]:
    def job_start(job, stages, group, time=1000):
        event = {
            "Event": "SparkListenerJobStart",
            "Job ID": job,
            "Submission Time": time,
        }
        properties = {"spark.jobGroup.id": group}
        return json.dumps({**event, "Stage IDs": stages, "Properties": properties})

    def job_end(job, time):
        return json.dumps(
            {"Event": "SparkListenerJobEnd", "Job ID": job, "Completion Time": time}
        )

    def task_end(stage, attempt, bytes_read, launch_time=0):
        event = {
            "Event": "SparkListenerTaskEnd",
            "Stage ID": stage,
            "Stage Attempt ID": attempt,
        }
        info = {"Launch Time": launch_time, "Finish Time": bytes_read}
        metrics = {"Shuffle Read Metrics": {"Local Bytes Read": bytes_read}}
        return json.dumps({**event, "Task Info": info, "Task Metrics": metrics})

    valid = task_end(1, 1, 1000)
    lines = [
        *(
            task_end(1, None, 1),
            task_end(1, 1, 2),
            task_end(1, 1, None),
            f" {task_end(1, 1, 4, 'unknown')} ",
        ),
        *(
            task_end(2, None, 8),
            task_end(3, 0, 16),
            task_end(4, 0, 32),
            task_end(None, 0, 64),
        ),
        *(
            valid[:-1],
            valid[:-5],
            valid + "}",
            valid + " x",
            valid + valid,
            f"[{valid}]",
            "null",
        ),
        *(job_start(0, [3], None), job_start(1, [1, 1, 3], "lsh_nht_16_base_join")),
        *(
            job_start(1, [1, 2], "lsh_nht_16_tau_"),
            job_start(2, [], "lsh_nht_64_tau_0.9", None),
        ),
        *(
            job_start(3, None, "lsh_nht_16_base_join\n"),
            job_start(4, [None], "LSH_nht_16_tau_0.8"),
        ),
        *(job_end(1, 1500), job_end(1, 9000), job_end(2, 1700)),
    ]
    return 2 * [
        {"run_id": -1, "line_no": n, "line": line}
        for n, line in enumerate(lines, start=1)
    ]


TABLES = {
    "fingerprints": fingerprints,
    "molecules": molecules,
    "submissions": submissions,
    "suspect_pairs": suspect_pairs,
    "probes": probes,
    "metric_lines": metric_lines,
    "run_events": run_events,
    "hash_models": list,
}


def write_tables(sample_dir: Path, target: Path) -> str:
    """Copy the sample tables, adding a second Parquet file of edge-case rows to each."""
    for name, build_rows in TABLES.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        folder = target / f"{name}.parquet"
        folder.mkdir()
        pq.write_table(sample, folder / "sample.parquet")
        pq.write_table(
            pa.Table.from_pylist(build_rows(), sample.schema), folder / "odd.parquet"
        )
    return str(target)
