"""k-means|| initialization: sample many candidates in a few passes instead of one pass per center.

See Bahmani et al., "Scalable k-means++" (2012). Each pass selects a fixed number of candidates with
the smallest sampling keys, which bounds the result size and avoids a pass to normalize the weights.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np

from zonelab.operators.clustering.lloyd import Fit, draw_starts, draw_sampling_keys
from zonelab.operators.clustering.points import Block, Points, TaskPoints

# Number of sampling passes, and candidates sampled per requested center in each pass.
DRAWING_PASSES, OVERSAMPLING = 4, 2


def oversample_starts(points: Points, fits: Sequence[Fit], seed: int) -> None:
    """Initialize each fit's centers in five passes over the points, regardless of k.

    Candidates are sampled by weight and squared distance to earlier candidates. A final pass
    weights each candidate by the points nearest to it, and k-means++ then runs on the candidates
    only. As with ``draw_starts``, the result does not depend on how the points are ordered or
    partitioned.
    """
    drafts = [replace(fit) for fit in fits]
    for _ in range(DRAWING_PASSES):
        for draft, samples in zip(
            drafts,
            points.combined(partial(_top_candidates, seed), drafts, _merge_candidates),
        ):
            candidates = samples.reshape(-1, 3)
            new_centers = candidates[np.isfinite(candidates[:, 0]), 1:].T
            draft.centers = np.hstack((draft.centers, new_centers))

    for fit, draft, weights in zip(
        fits, drafts, points.total(_candidate_weights, drafts)
    ):
        draw_starts(TaskPoints(Block(draft.centers, weights)), [fit], seed + 1)


def _top_candidates(seed: int, draft: Fit, block: Block) -> np.ndarray:
    """Return the block's smallest sampling keys and their positions, padded with infinity."""
    sample_size = OVERSAMPLING * len(draft.cluster_ids)
    keys, uniforms = draw_sampling_keys(seed, draft, block)
    if not draft.centers.size:
        # Rank zero-weight points last with finite keys, so an all-zero group still has candidates.
        keys = np.where(np.isfinite(keys), keys, uniforms * np.finfo(float).max)
    top_indices = np.argpartition(keys, min(sample_size, len(keys)) - 1)[:sample_size]
    candidates = np.vstack((keys[top_indices], block.positions[:, top_indices])).T
    return _merge_candidates(np.full(3 * sample_size, np.inf), candidates.ravel())


def _merge_candidates(leaders: np.ndarray, others: np.ndarray) -> np.ndarray:
    candidates = np.append(leaders, others).reshape(-1, 3)
    return candidates[np.lexsort(candidates.T[::-1])].ravel()[: len(leaders)]


def _candidate_weights(draft: Fit, block: Block) -> np.ndarray:
    return np.bincount(draft.assign(block)[0], block.weights, draft.centers.shape[1])
