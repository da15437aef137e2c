"""Constant-time longest common extension (LCE) queries within texts, using suffix trees.

Ukkonen's algorithm builds each text's tree in linear time. The longest common prefix (LCP) length
of two suffixes is the string depth of their leaves' lowest common ancestor (LCA), the shallowest
node that the Euler tour visits between the two leaves. The tours of all texts in a chunk are stored
in one array and indexed by a single sparse table.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from ledgerlight.llm.text_arrays import sizes_to_offsets


class RangeMinima:
    """A sparse table for range minimum queries over at most ``max_range`` values."""

    def __init__(self, values: np.ndarray, max_range: int) -> None:
        self._table = np.empty((max_range.bit_length(), len(values)), np.int32)
        self._table[0] = values
        for level, (prev_row, row) in enumerate(pairwise(self._table)):
            half = 1 << level
            np.minimum(prev_row[:-half], prev_row[half:], out=row[:-half])
            row[-half:] = prev_row[-half:]

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``[start, stop)`` range. Ranges must not be empty."""
        level = np.frexp(stop - start)[1] - 1
        return np.minimum(
            self._table[level, start], self._table[level, stop - (1 << level)]
        )

    def next_smaller(self) -> np.ndarray:
        """Return the index of each value's next smaller value, valid only within ``max_range``."""
        values = self._table[0]
        indices = np.arange(1, self._table.shape[1] + 1)
        for level in reversed(range(len(self._table))):
            indices += (
                self._table[level].take(indices, mode="clip") >= values
            ) << level
        return indices


class SuffixTrees:
    """Suffix trees for the texts ``symbols[offsets[i]:offsets[i + 1]]``.

    Each text must end in a sentinel that occurs nowhere else in it, and symbols must be
    non-negative. ``rank`` is each suffix's position in the Euler tour, ordered by text and then
    lexicographically.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        parent, depth, suffix = _build_forest(symbols, offsets)
        first_leaf, n_leaves = _compute_euler_tour(
            parent, symbols[suffix + depth[parent]], len(symbols)
        )
        # The LCA of adjacent leaves is the parent of the largest subtree that ends between them.
        ends = first_leaf + n_leaves
        has_next_sibling = ends < ends[parent]
        lcp = np.zeros(len(symbols), np.int32)
        lcp[ends[has_next_sibling] - 1] = depth[parent[has_next_sibling]]
        self.rank = first_leaf[: len(symbols)]
        self._turns = RangeMinima(lcp, int(np.diff(offsets).max()))

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions in the same text."""
        left, right = self.rank[left], self.rank[right]
        return self._turns.between(np.minimum(left, right), np.maximum(left, right))


def _build_ukkonen_tree(
    text: list[int],
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Return each leaf's parent, and each internal node's parent, depth and a suffix below it.

    The root is node 0. In a node's child map, the leaf for suffix ``i`` is encoded as ``~i``.
    """
    root: dict[int, int] = {}
    child_maps = [root]
    parent = [0]
    depth = [0]
    suffix = [0]
    suffix_link = [0]
    leaf_parent = [0] * len(text)
    node = pending = (
        0  # The active node, and the start of the longest suffix without a leaf.
    )
    for end, symbol in enumerate(text):
        unlinked_node = 0
        while pending < end:
            match_length = end - pending
            children = child_maps[node]
            edge_symbol = text[pending + depth[node]]
            child = children.get(edge_symbol)
            if child is None:
                children[edge_symbol] = ~pending
                branch_node = node
            elif child > 0 and depth[child] <= match_length:
                node = child
                continue
            elif (
                next_symbol := text[
                    (suffix[child] if child > 0 else ~child) + match_length
                ]
            ) == symbol:
                if unlinked_node:
                    suffix_link[unlinked_node] = node
                break
            else:
                children[edge_symbol] = branch_node = len(child_maps)
                child_maps.append({next_symbol: child, symbol: ~pending})
                parent.append(node)
                depth.append(match_length)
                suffix.append(pending)
                suffix_link.append(0)
                if child > 0:
                    parent[child] = branch_node
                else:
                    leaf_parent[~child] = branch_node
            if unlinked_node:
                suffix_link[unlinked_node] = branch_node
            leaf_parent[pending] = unlinked_node = branch_node
            node = suffix_link[node]
            pending += 1
        else:
            if symbol not in root:
                root[symbol] = ~end
                pending += 1
    return leaf_parent, parent, depth, suffix


def _build_forest(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's parent, depth and a suffix, leaves first. A root is its own parent."""
    texts = symbols.tolist()
    columns = ([], [], [], [])
    n_internal = []
    for start, stop in pairwise(offsets.tolist()):
        for column, values in zip(
            columns, tree := _build_ukkonen_tree(texts[start:stop])
        ):
            column += values
        n_internal.append(len(tree[-1]))
    leaf_parent, parent, depth, suffix = (
        np.array(column, np.int64) for column in columns
    )
    roots = len(symbols) + sizes_to_offsets(n_internal)[:-1]
    leaf_parent += np.repeat(roots, np.diff(offsets))
    return (
        np.concatenate([leaf_parent, parent + np.repeat(roots, n_internal)]),
        np.concatenate([np.zeros_like(leaf_parent), depth]),
        np.concatenate(
            [np.arange(len(symbols)), suffix + np.repeat(offsets[:-1], n_internal)]
        ),
    )


def _compute_euler_tour(
    parent: np.ndarray, label: np.ndarray, n_leaves: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, count the leaves preceding it in the Euler tour and the leaves in its subtree.

    Sums are propagated up and down by pointer doubling, so even deep trees need few passes.
    """
    is_root = parent == np.arange(len(parent))
    jumps = []
    jump_target = np.where(is_root, -1, parent)
    active_nodes = n_leaves + np.flatnonzero(~is_root[n_leaves:])
    while len(active_nodes):
        jumps.append((active_nodes, jump_target[active_nodes]))
        jump_target[active_nodes] = jump_target[jump_target[active_nodes]]
        active_nodes = active_nodes[jump_target[active_nodes] >= 0]

    leaf_counts = np.bincount(parent[:n_leaves], minlength=len(parent))
    leaf_counts[:n_leaves] = 1
    for nodes, ancestors in jumps:
        np.add.at(leaf_counts, ancestors, leaf_counts[nodes])

    # Treat the roots as siblings, ordered by text.
    sibling_order = np.argsort(np.where(is_root, parent, parent << 32 | label))
    leaf_offsets = sizes_to_offsets(leaf_counts[sibling_order])[:-1]
    is_first_child = (
        np.diff(np.where(is_root, 0, parent)[sibling_order], prepend=-1) != 0
    )
    first_leaf = np.empty_like(leaf_offsets)
    first_leaf[sibling_order] = leaf_offsets - np.maximum.accumulate(
        leaf_offsets * is_first_child
    )
    for nodes, ancestors in jumps:
        first_leaf[nodes] += first_leaf[ancestors]
    first_leaf[:n_leaves] += first_leaf[parent[:n_leaves]]
    return first_leaf, leaf_counts
