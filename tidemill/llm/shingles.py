"""Word shingle sets for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm.batches import flatten_with_offsets, lengths_to_offsets
from tidemill.llm.hashing import SpanHasher, mix64


class ShingleSets(NamedTuple):
    """Flattened shingle sets, with one entry per distinct shingle per text, grouped by text.

    ``numbers`` are collision-free shingle ids, valid only within this batch. ``hashes`` are stable across batches.
    """

    sizes: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Lowercase ASCII letters, split on ASCII whitespace, and build shingles of ``shingle_size`` consecutive words.

    A shorter text yields a single shingle of all its words. Null texts and texts without words yield none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    vocab_bytes, vocab_offsets = flatten_with_offsets(words.dictionary)
    # Word id 0 is reserved for padding texts that are shorter than one shingle.
    word_hashes = np.append(
        np.uint64(0),
        SpanHasher(vocab_bytes.astype(np.uint16) + 1)(
            vocab_offsets[:-1], vocab_offsets[1:]
        ),
    )
    word_ids = np.append(words.indices.to_numpy() + 1, np.zeros(shingle_size, np.int32))

    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    positions = np.arange(len(doc_indices))
    starts = np.flatnonzero(
        (positions + shingle_size <= offsets[doc_indices + 1])
        | (positions == offsets[doc_indices])
    )
    doc_indices = doc_indices[starts]
    remaining_words = offsets[doc_indices + 1] - starts
    shingle_ids = np.zeros(len(starts), np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    id_bound = 1
    for i in range(shingle_size):
        if id_bound * len(word_hashes) >= 1 << 63:
            shingle_ids = pd.factorize(shingle_ids)[0]
            id_bound = len(starts)
        next_ids = word_ids[starts + i] * (i < remaining_words)
        shingle_ids = shingle_ids * len(word_hashes) + next_ids
        id_bound = id_bound * len(word_hashes)
        hashes = mix64(hashes ^ word_hashes[next_ids])

    shingle_ids = pd.factorize(shingle_ids)[0]
    is_first = ~pd.Index(doc_indices * len(starts) + shingle_ids).duplicated()
    return ShingleSets(
        np.bincount(doc_indices[is_first], minlength=len(texts)),
        doc_indices[is_first],
        shingle_ids[is_first],
        hashes[is_first],
    )
