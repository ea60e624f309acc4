"""Brute-force Python reference implementations of the library's operations."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq
import xxhash

WIDTH = 2048
PRIME = 2038074743

# Maximum fraction of true pairs that a MinHash search may miss, by similarity threshold.
MAX_MISS_RATES = {0.80: 0.13, 0.90: 0.01, 0.95: 0.01}

Pairs = dict[tuple[int, int], float]


@dataclass
class Molecules:
    sets: dict[int, tuple[int, ...]]
    smiles: dict[int, str | None] = field(default_factory=dict)

    def __len__(self) -> int:
        return len(self.sets)

    def where(self, predicate: Callable[[int], bool]) -> "Molecules":
        return Molecules(
            {m: bits for m, bits in self.sets.items() if predicate(m)}, self.smiles
        )

    def fraction(self, percent: int) -> "Molecules":
        return self.where(lambda mol_id: bucket(self.smiles[mol_id]) < percent)

    @cached_property
    def matrix(self) -> np.ndarray:
        matrix = np.zeros((len(self), WIDTH), np.float32)
        for row, bits in enumerate(self.sets.values()):
            matrix[row, list(bits)] = 1
        return matrix

    def similarities(self, other: "Molecules") -> np.ndarray:
        intersection = (self.matrix @ other.matrix.T).astype(float)
        return intersection / (
            self.matrix.sum(1)[:, None] + other.matrix.sum(1) - intersection
        )

    def matches(self, other: "Molecules", tau: float) -> Pairs:
        ids = list(self.sets)
        other_ids = list(other.sets)
        similarity = self.similarities(other)
        match_indices = np.argwhere(similarity >= tau)
        return {
            (ids[a], other_ids[b]): float(similarity[a, b]) for a, b in match_indices
        }

    def pairs(self, tau: float) -> Pairs:
        return {
            (a, b): value for (a, b), value in self.matches(self, tau).items() if a < b
        }


def read(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def clean_bits(bits: Iterable[int | None] | None) -> tuple[int, ...]:
    return tuple(
        sorted({bit for bit in bits or () if bit is not None and 0 <= bit < WIDTH})
    )


def structure_id(smiles: str) -> int:
    return int.from_bytes(
        xxhash.xxh64(smiles.encode(), seed=42).digest(), "big", signed=True
    )


def bucket(smiles: str | None) -> int:
    return 42 if smiles is None else structure_id(smiles) % 100


def min_hash(bits: Iterable[int], a: int, b: int) -> int:
    return min(((bit + 1) * a + b) % PRIME for bit in bits)


def deduplicate_molecules(
    rows: Iterable[tuple[int | None, tuple[int, ...], str | None]],
) -> Molecules:
    """For each id, keep the nonempty bit set that sorts first, breaking ties by SMILES."""
    variants = defaultdict(list)
    for mol_id, bits, smiles in rows:
        if mol_id is not None and bits:
            variants[mol_id].append((bits, smiles is None, smiles))
    molecules = Molecules({})
    for mol_id, candidates in variants.items():
        molecules.sets[mol_id], _, molecules.smiles[mol_id] = min(candidates)
    return molecules


def library(data_dir) -> Molecules:
    return deduplicate_molecules(
        (r["id"], clean_bits(r["bits"]), r["smiles"])
        for r in read(data_dir, "fingerprints")
    )


def probes(data_dir) -> Molecules:
    return deduplicate_molecules(
        (r["probe_id"], clean_bits(r["bits"]), r["smiles"])
        for r in read(data_dir, "probes")
    )


def read_valid_wide_rows(data_dir) -> list[tuple[int, tuple[int, ...], str]]:
    bit_columns = [f"bit_{position}" for position in range(WIDTH)]
    rows = []
    for row in read(data_dir, "molecules"):
        values = [row[name] for name in bit_columns]
        if row["smiles"] is not None and None not in values and any(values):
            bits = tuple(position for position, value in enumerate(values) if value)
            rows.append((structure_id(row["smiles"]), bits, row["smiles"]))
    return rows


def working_set(data_dir) -> Molecules:
    return deduplicate_molecules(read_valid_wide_rows(data_dir))


def flat(pairs: Pairs) -> list[tuple[int, int, float]]:
    return [(a, b, similarity) for (a, b), similarity in pairs.items()]


def build_adjacency(pairs: Pairs) -> dict[int, dict[int, float]]:
    adjacency = defaultdict(dict)
    for (a, b), similarity in pairs.items():
        adjacency[a][b] = adjacency[b][a] = similarity
    return adjacency


def top_k_matches(matches: Pairs, k: int) -> set[tuple[int, int]]:
    """Return the ``k`` most similar matches per left id, breaking ties by lowest right id."""
    by_left_id = defaultdict(list)
    for (a, b), similarity in matches.items():
        by_left_id[a].append((-similarity, b))
    return {
        (a, b)
        for a, candidates in by_left_id.items()
        for _, b in sorted(candidates)[:k]
    }


def find_components_and_hops(
    pairs: Pairs, nodes: Iterable[int]
) -> dict[int, tuple[int, int]]:
    """Map each node to the lowest node in its connected component and the hop count from it."""
    adjacency, visited = build_adjacency(pairs), {}
    for root in sorted(nodes):
        frontier, hops = {root} - visited.keys(), 0
        while frontier:
            visited |= dict.fromkeys(frontier, (root, hops))
            frontier = {
                other for node in frontier for other in adjacency[node]
            } - visited.keys()
            hops += 1
    return visited


def assign_leaders(pairs: Pairs, nodes: Iterable[int]) -> dict[int, tuple[int, float]]:
    """Cluster by sphere exclusion, mapping each node to its leader and their similarity."""
    adjacency = build_adjacency(pairs)
    assignments = {}
    for node in sorted(nodes, key=lambda node: (-len(adjacency[node]), node)):
        if node not in assignments:
            assignments[node] = node, 1.0
            for neighbor, similarity in adjacency[node].items():
                assignments.setdefault(neighbor, (node, similarity))
    return assignments


def is_acceptable_count(count: int, true_pairs: Pairs, tau: float) -> bool:
    """Return whether a MinHash pair count is within the allowed miss rate at ``tau``."""
    true_count = sum(similarity >= tau for similarity in true_pairs.values())
    return (
        true_count - math.ceil(true_count * MAX_MISS_RATES[tau]) <= count <= true_count
    )
