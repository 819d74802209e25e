"""NumPy routines with no efficient Spark SQL equivalent. They run on Arrow batches."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this fraction of its sum of squares, a one-pass variance is unreliable due to catastrophic cancellation.
_CONDITIONING_THRESHOLD = 1e-3


def exponential_moving_average(
    values: np.ndarray, lengths: np.ndarray, span: int
) -> np.ndarray:
    """Compute the EMA of each series concatenated in `values`, vectorized across series at each step."""
    alpha = 2 / (span + 1)
    offsets = np.cumsum(lengths) - lengths
    ema = values.copy()
    for step in range(1, lengths.max(initial=0)):
        indices = offsets[lengths > step] + step
        ema[indices] = alpha * values[indices] + (1 - alpha) * ema[indices - 1]
    return ema


def solve_irr_growth_factor(
    cash_flows: np.ndarray,
    years: np.ndarray,
    lengths: np.ndarray,
    bracket: tuple[float, float],
    num_iterations: int,
) -> np.ndarray:
    """Solve sum(cash_flows * g**years) = 0 for g by bisection, for each concatenated series.

    Returns NaN for a series whose sum does not change sign over the bracket.
    """
    series_ids = np.repeat(np.arange(len(lengths)), lengths)

    def future_value_sign(factors: np.ndarray) -> np.ndarray:
        return np.sign(
            np.bincount(
                series_ids,
                cash_flows * factors[series_ids] ** years,
                minlength=len(lengths),
            )
        )

    low, high = (np.full(len(lengths), float(bound)) for bound in bracket)
    low_sign = future_value_sign(low)
    is_bracketed = low_sign * future_value_sign(high) < 0
    for _ in range(num_iterations):
        midpoint = (low + high) / 2
        is_root_above = future_value_sign(midpoint) == low_sign
        low = np.where(is_root_above, midpoint, low)
        high = np.where(is_root_above, high, midpoint)
    return np.where(is_bracketed, (low + high) / 2, np.nan)


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and Pearson correlation for each pair of left and right rows, treating NaN as missing.

    The correlation is NaN if the overlap is below `min_overlap` or either row is constant over it.
    """
    mask_x, mask_y = (~np.isnan(matrix) * 1.0 for matrix in (left, right))
    x, y = (
        np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    overlap = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)

    has_min_overlap = overlap >= min_overlap
    is_unstable = (sq_dev_x <= _CONDITIONING_THRESHOLD * sum_sq_x) | (
        sq_dev_y <= _CONDITIONING_THRESHOLD * sum_sq_y
    )
    for row, column in zip(*np.nonzero(has_min_overlap & is_unstable)):
        overlap_mask = mask_x[row] * mask_y[column] > 0
        pair = np.stack([left[row, overlap_mask], right[column, overlap_mask]])
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return overlap.astype(np.int64), np.where(
        has_min_overlap, np.clip(correlation, -1, 1), np.nan
    )
