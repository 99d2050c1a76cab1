"""Conversion of texts to arrays of lowercase code points for the classifiers."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from tidemill.llm.batches import lengths_to_offsets


def normalize_characters(
    texts: Sequence[str | None], categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of ``texts`` and the start offset of each text.

    Characters outside the Unicode ``categories`` (L for letters, M for marks, N for numbers) are mapped to 0. A 0
    separator is also inserted before each text and after the last, so character ``i`` of text ``t`` is at
    ``offsets[t] + 1 + i``.
    """
    texts = [text or "" for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(unique_code_points[-1] + 1, np.uint32)
    lookup_table[unique_code_points] = [
        ord(char.lower()[0]) * (unicodedata.category(char)[0] in categories)
        for char in map(chr, unique_code_points)
    ]
    return lookup_table.take(code_points), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )
