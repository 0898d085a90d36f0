"""Links between the rows of two tiles."""

from __future__ import annotations

import numpy as np


def smallest_reached(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches along ``links``.

    ``rows`` and ``columns`` hold their ids; an id in both is one node."""
    ids = np.unique(np.concatenate([rows, columns]))
    own = [np.searchsorted(ids, x) for x in (rows, columns)]
    low = np.arange(len(ids), dtype=np.int32)
    while True:
        before = low.copy()
        a, b = low[own[0]], low[own[1]]
        a = np.minimum(a, np.where(links, b[None, :], np.int32(len(ids))).min(1, initial=len(ids)))
        b = np.minimum(b, np.where(links, a[:, None], np.int32(len(ids))).min(0, initial=len(ids)))
        np.minimum.at(low, own[0], a)
        np.minimum.at(low, own[1], b)
        if (low == before).all():
            return ids[low[own[0]]], ids[low[own[1]]]
