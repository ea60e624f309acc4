"""Extract Murcko scaffolds (rings and the linkers between them) from SMILES strings.

Spark tokenizes the strings. SMILES encodes a depth-first traversal of a molecule's spanning tree,
so the subtree below any bond is a contiguous token range. Prefix sums over a whole batch then
identify the bonds with rings on both sides. No step loops over molecules or atoms.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

# A token is an atom, a ring-closure label, a bond, a branch parenthesis or a fragment separator.
ATOM_PATTERN = r"\[[^\[\]]+\]|Br|Cl|[BCNOPSFIbcnops*]"
RING_PATTERN = r"%[0-9][0-9]|[0-9]"
TOKEN_PATTERN = rf"{ATOM_PATTERN}|{RING_PATTERN}|[-=#$:/\\().]"

BOND_ORDERS = {"=": 2, "#": 3, "$": 4}

# Scaffolds are considered equal if their atom neighborhoods match within this many bonds.
KEY_RADIUS = 16


def scaffold(smiles: str) -> Column:
    """Return the Murcko scaffold as a ``(text, key)`` struct.

    ``text`` is the SMILES without side chains or stereochemistry. It is empty for acyclic molecules
    and null if the input cannot be parsed, including when a ring or branch spans a dot. ``key`` is
    a hash of the scaffold graph, independent of atom order and of aromatic versus Kekule notation.
    """
    normalized = regexp_replace(smiles, r"^\s+|\s+$|@", "")
    normalized = regexp_replace(normalized, r"\[([BCNOPSc])H?[0-9]?\]", "$1")
    tokens = regexp_extract_all(concat(normalized, lit(".")), lit(TOKEN_PATTERN), 0)
    valid_tokens = when(regexp_replace(normalized, TOKEN_PATTERN, "") == "", tokens)
    return arrow_udf(_compute_scaffolds, "text string, key long")(
        coalesce(valid_tokens, lit(["."]))
    )


class _ParseTree(NamedTuple):
    """Bond connectivity for a batch of molecules, expressed in token indices."""

    is_atom: np.ndarray
    anchor: np.ndarray  # Index of the atom that each token attaches to, or -1.
    end: np.ndarray  # Index of the token that closes the enclosing branch or fragment.
    ring_opens: np.ndarray
    ring_closes: np.ndarray
    faulty: np.ndarray


def _match_tokens(tokens: pa.DictionaryArray, pattern: str) -> np.ndarray:
    matches = pc.match_substring_regex(tokens.dictionary, f"^(?:{pattern})$")
    return matches.to_numpy(zero_copy_only=False)[tokens.indices.to_numpy()]


def _parse_tokens(tokens: pa.DictionaryArray) -> _ParseTree:
    patterns = ATOM_PATTERN, RING_PATTERN, "[(]", "[)]", "[.]"
    is_atom, is_ring, is_open, is_close, is_dot = (
        _match_tokens(tokens, pattern) for pattern in patterns
    )
    token_idx = np.arange(len(tokens))
    fragment = np.cumsum(is_dot) - is_dot
    nesting = np.cumsum(is_open) - np.cumsum(is_close)
    depth = nesting - np.append(0, nesting[is_dot])[fragment] + is_close

    by_depth = np.lexsort((depth, fragment))
    terminators = np.where((is_close | is_dot)[by_depth], token_idx, token_idx[-1])
    end = np.empty_like(token_idx)
    end[by_depth] = by_depth[np.minimum.accumulate(terminators[::-1])[::-1]]

    # After a branch, the chain resumes from the atom before it. Find that atom by pointer jumping.
    last_atom = np.append(
        np.where(is_atom, token_idx, np.where(is_dot, -1, token_idx - 1)), -1
    )
    branches = np.flatnonzero(
        is_open & is_close[end] & (end > token_idx) & (fragment[end] == fragment)
    )
    last_atom[end[branches]] = branches - 1
    while (last_atom != last_atom[last_atom]).any():
        last_atom = last_atom[last_atom]
    anchor = last_atom[token_idx - 1]

    label_idx = np.flatnonzero(is_ring)
    label_keys = (
        fragment[label_idx] * len(tokens.dictionary)
        + tokens.indices.to_numpy()[label_idx]
    )
    label_idx = label_idx[np.argsort(label_keys, kind="stable")]
    label_keys = np.sort(label_keys)
    closing_idx = np.flatnonzero(
        (np.arange(len(label_keys)) - np.searchsorted(label_keys, label_keys)) % 2
    )
    ring_opens = label_idx[closing_idx - 1]
    ring_closes = label_idx[closing_idx]

    is_bond = ~(is_atom | is_ring | is_open | is_close | is_dot)
    is_invalid = is_ring.copy()
    is_invalid[ring_opens] = is_invalid[ring_closes] = (
        anchor[ring_opens] == anchor[ring_closes]
    )
    is_invalid |= (
        (is_close & (depth < 1)) | (is_dot & (depth != 0)) | (~is_atom & (anchor < 0))
    )
    is_invalid |= (is_bond & ~np.roll(is_atom | is_ring, -1)) | (
        is_open & ~np.roll(is_atom | is_bond, -1)
    )
    return _ParseTree(is_atom, anchor, end, ring_opens, ring_closes, is_invalid)


def _compute_scaffolds(texts: pa.Array) -> pa.Array:
    """Compute scaffolds for a batch of tokenized SMILES, returning null for invalid rows."""
    is_invalid_token = _parse_tokens(texts.flatten().dictionary_encode()).faulty
    row_idx = pc.list_parent_indices(texts).to_numpy()
    is_valid_row = np.bincount(row_idx, is_invalid_token, len(texts)) == 0
    placeholder = pa.scalar(["C", "."], texts.type)
    text, key = _extract_frameworks(pc.if_else(is_valid_row, texts, placeholder))
    return pa.StructArray.from_arrays(
        [text, key], ["text", "key"], mask=pa.array(~is_valid_row)
    )


def _extract_frameworks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens = texts.flatten().dictionary_encode()
    row_idx = pc.list_parent_indices(texts).to_numpy()
    tree = _parse_tokens(tokens)
    token_idx = np.arange(len(tokens))
    is_dot = _match_tokens(tokens, "[.]")
    fragment = np.cumsum(is_dot) - is_dot
    bond_order = sum(
        order * _match_tokens(tokens, f"[{bond}]")
        for bond, order in BOND_ORDERS.items()
    )
    order = np.roll(bond_order, 1)

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[tree.end] - prefix_sums[token_idx]

    # The two ends of a ring closure cancel out, so a nonzero sum means a ring leaves the subtree.
    ring_hashes = np.zeros(len(tokens), np.int64)
    ring_hashes[tree.ring_opens] = _hash_values(tree.ring_opens + 1)
    ring_hashes[tree.ring_closes] = -ring_hashes[tree.ring_opens]
    has_parent = tree.is_atom & (tree.anchor >= 0)
    subtree_ring_ends = sum_subtrees(ring_hashes != 0)
    bond_mask = (
        has_parent
        & (subtree_ring_ends > 0)
        & (subtree_ring_ends < np.bincount(fragment, ring_hashes != 0)[fragment])
    )
    core_mask = bond_mask.copy()
    core_mask[tree.anchor[bond_mask | (ring_hashes != 0)]] = True
    bond_mask |= has_parent & (order == 2) & (core_mask | core_mask[tree.anchor])
    atom_mask = core_mask | bond_mask
    atom_mask[tree.anchor[bond_mask]] = True

    token_mask = (
        atom_mask
        | (ring_hashes != 0)
        | ((bond_order > 0) & np.roll(bond_mask | (ring_hashes != 0), -1))
    )
    token_mask |= is_dot & (np.bincount(fragment, atom_mask)[fragment] > 0)
    subtree_has_scaffold = sum_subtrees(atom_mask) > 0
    branches = np.flatnonzero(
        _match_tokens(tokens, "[(]") & atom_mask[tree.anchor] & subtree_has_scaffold
    )
    branches = branches[sum_subtrees(token_mask)[tree.end[branches] + 1] > 0]
    token_mask[branches] = token_mask[tree.end[branches]] = True
    has_cut_bond = np.zeros(len(tokens), bool)
    has_cut_bond[has_parent & ~bond_mask] = has_cut_bond[
        tree.anchor[has_parent & ~bond_mask]
    ] = True
    output_tokens = pc.if_else(
        has_cut_bond & _match_tokens(tokens, "n"), "[nH]", texts.flatten()
    ).filter(token_mask)
    offsets = np.searchsorted(row_idx[token_mask], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    text = pc.utf8_rtrim(
        pc.binary_join(pa.ListArray.from_arrays(offsets, output_tokens), ""), "."
    )

    closures = tree.ring_opens, tree.ring_closes
    atom_hashes = _compute_atom_hashes(
        tokens,
        first=np.append(token_idx[bond_mask], tree.anchor[closures[0]]),
        second=np.append(tree.anchor[bond_mask], tree.anchor[closures[1]]),
        order=np.append(
            order[bond_mask], np.maximum(*(order[label_idx] for label_idx in closures))
        ),
        in_ring=np.append(
            sum_subtrees(ring_hashes)[bond_mask] != 0, np.ones(len(closures[0]), bool)
        ),
    )
    return text, np.add.reduceat(
        atom_hashes * atom_mask, np.searchsorted(row_idx, np.arange(len(texts)))
    )


def _compute_atom_hashes(
    tokens: pa.DictionaryArray,
    first: np.ndarray,
    second: np.ndarray,
    order: np.ndarray,
    in_ring: np.ndarray,
) -> np.ndarray:
    """Hash each atom's neighborhood using color refinement (Weisfeiler and Leman, 1968).

    All ring bonds are treated as equivalent, and a carbon is considered unsaturated whether it is
    written as aromatic or with a multiple bond.
    """
    symbols = (
        token.upper().replace("H", "").strip("[]")
        for token in tokens.dictionary.to_pylist()
    )
    element_hashes = np.array([zlib.crc32(symbol.encode()) for symbol in symbols])[
        tokens.indices.to_numpy()
    ]
    is_unsaturated = _match_tokens(tokens, "c")
    is_unsaturated[first[order > 1]] = is_unsaturated[second[order > 1]] = True
    atom_hashes = _hash_values(
        2 * element_hashes + (is_unsaturated & _match_tokens(tokens, "[Cc]"))
    )
    bond_types = np.where(in_ring, 1, order)
    for _ in range(KEY_RADIUS):
        neighborhood_sums = atom_hashes.copy()
        np.add.at(
            neighborhood_sums, first, _hash_values(atom_hashes[second] + bond_types)
        )
        np.add.at(
            neighborhood_sums, second, _hash_values(atom_hashes[first] + bond_types)
        )
        atom_hashes = _hash_values(neighborhood_sums)
    return atom_hashes


def _hash_values(values: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(values).view(np.int64)
