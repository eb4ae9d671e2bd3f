"""Detect and adjust for persistent level shifts in a location's temperatures, e.g. after a sensor change.

Subtracting a peer's series removes their shared weather, which exposes shifts of a degree or two.
A shift is attributed to the location only if a majority of comparisons show it; one seen against a
single peer belongs to that peer. A location with fewer than two peers is also compared with its
own annual cycle, which detects only large shifts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.models.linear import YEAR_DAYS
from gaugehouse.models.peers import find_weather_peers
from gaugehouse.operators.daily import compute_valid_mean_temps
from gaugehouse.session import checkpoint_dataframe, register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class BreakDetectionConfig:
    """Thresholds for break detection.

    A shift must be at least `min_shift` degrees Celsius and `min_score` standard errors, with at least
    `min_days` of data on each side. Each location is compared with its top `peers` peers.
    """

    min_shift: float = 1.0
    min_score: float = 5.0
    min_days: int = 60
    peers: int = 5


def adjust_for_breaks(
    observations: DataFrame,
    sites: DataFrame,
    rules: BreakDetectionConfig = BreakDetectionConfig(),
) -> DataFrame:
    """Adjust each location's daily mean temperatures to the level of its latest segment.

    Returns one row per location and day with a physically possible minimum and maximum. `segment` numbers
    the periods between breaks from 1, `shift` is the step size on the first day of a new segment, and
    `adjusted_temp` is `mean_temp + adjustment`. `peers` is the number of peers used for comparison.
    """
    # Each array is bounded to one entry per calendar day, regardless of how many reports the location sent.
    location_series = checkpoint_dataframe(
        compute_valid_mean_temps(observations)
        .groupBy("location_key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(F.unix_date("obs_date").alias("day"), "mean_temp")
                )
            ).alias("entries")
        )
        .select("location_key", "entries.day", "entries.mean_temp")
    )
    daily_temps = location_series.select(
        "location_key", F.inline(F.arrays_zip("day", "mean_temp"))
    )
    peer_series = (
        find_weather_peers(
            daily_temps.withColumn("obs_date", F.date_from_unix_date("day")),
            sites,
            rules.peers,
        )
        .join(location_series.withColumnRenamed("location_key", "peer_key"), "peer_key")
        .groupBy("location_key")
        .agg(F.collect_list(F.struct("day", "mean_temp")).alias("peer_records"))
    )
    adjusted = location_series.join(peer_series, "location_key", "left").mapInPandas(
        partial(_adjust_batches, rules=rules),
        "location_key bigint, day int, mean_temp double, segment int, shift double, adjustment double, peers int",
    )
    return adjusted.select(
        "location_key",
        F.date_from_unix_date("day").alias("obs_date"),
        "mean_temp",
        "segment",
        "shift",
        "adjustment",
        (F.col("mean_temp") + F.col("adjustment")).alias("adjusted_temp"),
        "peers",
    )


def _adjust_batches(
    batches: Iterator[pd.DataFrame], rules: BreakDetectionConfig
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for location_key, days, temps, peers in batch.itertuples(index=False):
            peers = [] if peers is None else peers
            comparisons = [
                _compute_peer_difference(days, temps, peer["day"], peer["mean_temp"])
                for peer in peers
            ]
            shifts = _find_shifts(days, comparisons + [temps] * (len(peers) < 2), rules)
            cumulative_shift = np.cumsum(shifts)
            yield pd.DataFrame(
                {
                    "location_key": location_key,
                    "day": days,
                    "mean_temp": temps,
                    "segment": 1 + np.cumsum(shifts != 0),
                    "shift": np.where(shifts != 0, shifts, np.nan),
                    "adjustment": cumulative_shift[-1] - cumulative_shift,
                    "peers": len(peers),
                }
            )


def _compute_peer_difference(
    days: np.ndarray, temps: np.ndarray, peer_days: np.ndarray, peer_temps: np.ndarray
) -> np.ndarray:
    """Return the location's temperature minus the peer's for each day, or NaN where the peer has no value."""
    peer_indices = np.searchsorted(peer_days, days).clip(max=len(peer_days) - 1)
    return np.where(
        peer_days[peer_indices] == days, temps - peer_temps[peer_indices], np.nan
    )


def _find_shifts(
    days: np.ndarray, comparisons: list[np.ndarray], rules: BreakDetectionConfig
) -> np.ndarray:
    """Return the shift on each day, or 0 if there is no break. Breaks are selected greedily, most significant first."""
    break_indices: list[int] = []
    while True:
        sizes, scores = _compute_consensus_steps(
            days, comparisons, break_indices, rules.min_days
        )
        best_index = int(np.argmax(np.abs(scores)))
        if (
            abs(scores[best_index]) < rules.min_score
            or abs(sizes[best_index]) < rules.min_shift
        ):
            break
        break_indices.append(best_index)

    shifts = np.zeros(len(days))
    for break_index in break_indices:
        other_breaks = [index for index in break_indices if index != break_index]
        shifts[break_index] = _compute_consensus_steps(
            days, comparisons, other_breaks, rules.min_days
        )[0][break_index]
    return shifts


def _compute_consensus_steps(
    days: np.ndarray,
    comparisons: list[np.ndarray],
    break_indices: list[int],
    min_days: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median size of an additional step on each day, and the score reached by a majority of comparisons."""
    sizes, scores = np.sort(
        [_fit_steps(days, values, break_indices, min_days) for values in comparisons],
        axis=0,
    ).swapaxes(0, 1)
    valid_counts = np.isfinite(scores).sum(axis=0)
    day_indices = np.arange(len(days))
    lower = ((valid_counts - 1) // 2, day_indices)
    upper = (valid_counts // 2, day_indices)
    consensus_scores = np.clip(0.0, scores[lower], scores[upper])
    return np.nan_to_num((sizes[lower] + sizes[upper]) / 2), np.where(
        valid_counts >= min(2, len(comparisons)), consensus_scores, 0.0
    )


def _fit_steps(
    days: np.ndarray, values: np.ndarray, break_indices: list[int], min_days: int
) -> np.ndarray:
    """Return the least-squares size and score of a candidate step on each day.

    The fit controls for the annual cycle and the steps at `break_indices`. Both results are NaN where
    the step would leave fewer than `min_days` valid values on either side.
    """
    is_valid = np.isfinite(values)
    day_indices = np.arange(len(days))
    angle = 2 * np.pi * days / YEAR_DAYS
    step_indicators = (day_indices >= start for start in (0, *break_indices))
    design = (
        np.column_stack([np.sin(angle), np.cos(angle), *step_indicators])
        * is_valid[:, None]
    )
    gram_inverse = np.linalg.pinv(design.T @ design, hermitian=True)
    residuals = np.nan_to_num(values) - design @ (
        gram_inverse @ (design.T @ np.nan_to_num(values))
    )

    # Use suffix sums to fit all candidate steps at once.
    counts, term_sums, residual_sums = (
        np.cumsum(array[::-1], axis=0)[::-1] for array in (is_valid, design, residuals)
    )
    boundary_distance = np.abs(
        counts[:, None] - np.append(counts[[0, *break_indices]], 0)
    ).min(axis=1)
    step_sum_squares = counts - ((term_sums @ gram_inverse) * term_sums).sum(axis=1)
    step_sum_squares = np.where(
        (boundary_distance >= min_days) & (step_sum_squares > 1e-6),
        step_sum_squares,
        np.nan,
    )
    sizes = residual_sums / step_sum_squares
    return np.array(
        [
            sizes,
            sizes
            * np.sqrt(
                step_sum_squares / _estimate_long_run_variance(residuals[is_valid])
            ),
        ]
    )


def _estimate_long_run_variance(residuals: np.ndarray, block_days: int = 20) -> float:
    """Estimate the long-run variance, which exceeds the ordinary variance because weather is autocorrelated.

    Uses differences between adjacent block means, since a step affects only one or two of them.
    """
    block_means = (
        residuals[: len(residuals) // block_days * block_days]
        .reshape(-1, block_days)
        .mean(axis=1)
    )
    return (
        max(np.mean(np.diff(block_means) ** 2) * block_days / 2, 1e-6)
        if len(block_means) > 1
        else np.inf
    )
