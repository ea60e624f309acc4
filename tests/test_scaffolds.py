"""Tests for scaffold extraction from SMILES strings."""

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force
from tests.helpers import assert_same_rows, run_sql
from twinprint.functions.smiles import scaffold
from twinprint.operators.scaffolds import with_derived_scaffold
from twinprint.plans import chemistry, chemistry_sql
from twinprint.sources.tables import create_report_df

EXPECTED_SCAFFOLDS = {
    "CC(=O)Oc1ccccc1C(=O)O": "c1ccccc1",
    "Cc1ccc(cc1)C[C@H](N)Cc1ccncc1": "c1ccc(cc1)CCCc1ccncc1",
    "CCC1CCC(=O)CC1": "C1CCC(=O)CC1",
    "CC=C1CC(CC1)Cl": "C=C1CCCC1",
    "NC(C1CC1)(O)C": "C1CC1",
    "c1ccccc1C(=O)N(C)C%12CC%12": "c1ccccc1C(=O)NC%12CC%12",
    "C1CC1/C=C\\C1CC1.OC1CO1": "C1CC1C=CC1CC1.C1CO1",
    "Cn1cccc1": "[nH]1cccc1",
    " Oc1cccc2ccccc12.[Na+] ": "c1cccc2ccccc12",
    "CC(C)C=O": "",
    "C" * 5000: "",
}

# Synthetic inputs that are deliberately unparseable.
INVALID_SMILES = (
    None,
    "",
    "c1ccccc",
    "C(C",
    "CC)",
    "C)C(C",
    "C11",
    "C=",
    "(C)",
    "C(.C)",
    "Cé",
    "n/a",
)

SAME_SCAFFOLD_SMILES = (
    ("c1ccccc1", "CC1=CC=CC=C1", "C=1C=CC=CC1C"),
    ("C1CCCCC1", "C1CC[CH2]CC1", "C%10CCC(CC%10)O"),
    ("c1cc[nH]c1", "Cn1cccc1", "C1=CNC=C1"),
    ("O=C1CCCCC1", "CCC1CCC(=O)CC1"),
    ("O=C(NC1CC1)c1ccccc1", "c1ccccc1C(=O)N(C)C%12CC%12"),
    ("n1ccc(CCCc2ccccc2)cc1", "Cc1ccc(cc1)C[C@H](N)Cc1ccncc1"),
    ("c1ccc2ccccc2c1", "Oc1cccc2ccccc12"),
    ("c1ccncc1C1CC1",),
    ("c1cnccc1C1CC1",),
    ("C1CCC2CCCCC2C1",),
    ("C1CCCC1C1CCCC1",),
    ("C1=CCCCC1",),
)


def collect_derived_scaffolds(spark, smiles_values: Iterable[str | None]) -> dict:
    smiles_df = create_report_df(spark, zip(set(smiles_values)), "smiles string")
    return dict(with_derived_scaffold(smiles_df).collect())


def test_scaffold_removes_side_chains_and_isolates_invalid_smiles(spark):
    expected = [
        case
        for invalid in INVALID_SMILES
        for case in ((invalid, None), *EXPECTED_SCAFFOLDS.items())
    ]
    smiles_df = create_report_df(
        spark, expected, "smiles string, framework string"
    ).coalesce(1)
    assert_same_rows(smiles_df.select("smiles", scaffold("smiles")["text"]), expected)


def test_equivalent_scaffolds_are_normalized_and_isomers_stay_distinct(spark):
    derived = collect_derived_scaffolds(spark, sum(SAME_SCAFFOLD_SMILES, ()))
    assert all(
        len({derived[smiles] for smiles in group}) == 1
        for group in SAME_SCAFFOLD_SMILES
    )
    assert len(set(derived.values())) == len(SAME_SCAFFOLD_SMILES)
    assert derived["CC1=CC=CC=C1"] == "c1ccccc1"


def test_derived_scaffolds_match_library_scaffolds(spark, samples):
    rows = brute_force.read(samples / "sf0.01", "fingerprints")
    cases = [
        (row["smiles"], row["scaffold"])
        for row in rows
        if row["smiles"] and row["scaffold"]
    ]
    derived = collect_derived_scaffolds(
        spark, (smiles for case in cases for smiles in case)
    )
    matches = sum(
        derived[smiles] == derived[expected] is not None for smiles, expected in cases
    )
    assert matches >= 0.99 * len(cases)


def test_extraction_returns_one_row_per_distinct_smiles(spark, data_dir):
    column = pq.read_table(f"{data_dir}/molecules.parquet", columns=["smiles"])[
        "smiles"
    ]
    counts = Counter(column.drop_null().to_pylist())
    statuses = {None: "unreadable", "": "acyclic"}
    expected = []
    for smiles, derived in collect_derived_scaffolds(spark, counts).items():
        status = statuses.get(derived, "ring_system")
        expected.append(
            (brute_force.structure_id(smiles), smiles, derived, status, counts[smiles])
        )
    assert_same_rows(chemistry.scaffold_extraction(spark, data_dir), expected)


def test_derived_summary_matches_reference_sql_on_precomputed_scaffolds(
    spark, data_dir, incoming, tmp_path
):
    placeholders = {"smiles": "", "sa_label": 0, "sa_score": 1.0}
    derived = collect_derived_scaffolds(spark, incoming.smiles.values())
    rows = [
        {"id": m, "bits": bits, "scaffold": derived[incoming.smiles[m]], **placeholders}
        for m, bits in incoming.sets.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "fingerprints.parquet")
    expected = run_sql(chemistry_sql.SCAFFOLD_REPLICA_SUMMARY, tmp_path)
    assert_same_rows(chemistry.derived_scaffold_summary(spark, data_dir), expected)
