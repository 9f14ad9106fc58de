"""Groups of rows that links connect, within one task."""

from __future__ import annotations

import numpy as np


def first_reached(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the number of the first row that links lead to."""
    group = np.full(len(links), -1)
    for i in range(len(links)):
        if group[i] < 0:
            reached = new = np.arange(len(links)) == i
            while new.any():
                new = links[new].any(0) & ~reached
                reached = reached | new
            group[reached] = i
    return group
