"""Groups of linked rows inside one task."""

from __future__ import annotations

import numpy as np


def component_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: each row's component, named by its first row."""
    n = len(linked)
    label = np.arange(n)
    while n:
        nearest = np.minimum(np.where(linked, label[None, :], n).min(axis=1), label)
        nearest = nearest[nearest]
        if (nearest == label).all():
            break
        label = nearest
    return label
