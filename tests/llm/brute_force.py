"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def remove_repeated_substrings(
    texts: Mapping[int, str | None], width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte spans and the remaining bytes of each text."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def near_duplicates(texts: Mapping[int, str | None], width: int) -> list[tuple]:
    """Return (id, shingle count, component id, kept) for each text, using a Jaccard threshold of 0.8."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        overlap = len(left & right)
        return 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    component_ids = components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def find_similar_vectors(rows: list[tuple], min_similarity: float) -> list[tuple]:
    """Return (id, edge count, component id, kept) for each (id, vector, label) row, using cosine similarity."""
    groups, edges = {}, []
    for vec_id, vector, label in rows:
        if is_valid_vector(vector) and label is not None:
            groups.setdefault((label, len(vector)), {})[vec_id] = np.array(
                vector
            ) / np.linalg.norm(vector)
    for unit_vectors in groups.values():
        edges += [
            (a, b)
            for a, b in combinations(unit_vectors, 2)
            if unit_vectors[a] @ unit_vectors[b] >= min_similarity
        ]
    component_ids = components([row[0] for row in rows], edges)
    endpoints = [node for edge in edges for node in edge]
    return [
        (
            vec_id,
            endpoints.count(vec_id),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in sorted(component_ids)
    ]


def find_nearest_neighbours(
    vectors: Mapping[int, list | None], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return the top ``k`` (query id, rank, neighbour id, inner product) rows per query, sorted by query and rank."""
    vectors, results = {
        vec_id: np.array(vector)
        for vec_id, vector in vectors.items()
        if is_valid_vector(vector)
    }, []
    for query_id in sorted(vectors.keys() & query_ids):
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        ranked = sorted(
            (-float(np.cumsum(vectors[query_id] * vectors[vec_id])[-1]), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results
