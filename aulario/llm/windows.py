"""Sliding windows over NumPy arrays."""

import numpy as np


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, in about log2(``width``) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
