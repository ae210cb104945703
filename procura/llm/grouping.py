"""Groups of linked rows within one task."""

from __future__ import annotations

import numpy as np


def smallest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the smallest row that links between ``left`` and ``right`` reach."""
    label = np.arange(size)
    before = None
    while before is None or (before != label).any():
        before = label.copy()
        np.minimum.at(label, left, before[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
    return label
