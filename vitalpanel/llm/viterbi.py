"""Batched Viterbi decoding with a constant penalty for each label transition."""

import numpy as np

LANE_STEPS = 128


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span in the optimal labelling.

    ``scores`` is an integer matrix with one row per item and one column per label. Sequence ``i``
    occupies rows ``offsets[i]:offsets[i + 1]``. The optimal labelling maximises a sequence's total
    score minus ``penalty`` per label change. Ties prefer the current label, then the lowest one.
    Spans are returned in order and cover all rows.
    """
    is_seq_start = np.zeros(len(scores) + 1, bool)
    is_seq_start[offsets] = True
    is_seq_start = is_seq_start[:-1]
    score_gaps = _compute_score_gaps(
        scores, np.where(is_seq_start, 0, -penalty).astype(scores.dtype)
    )

    is_span_start = (np.roll(score_gaps, 1, axis=0) < -penalty) | is_seq_start[:, None]
    row_indices = np.arange(len(scores), dtype=np.int32)[:, None]
    backpointers = np.maximum.accumulate(is_span_start * row_indices, axis=0)

    # Backtrack through all sequences at once, one span per iteration.
    label_by_start = np.full(len(scores), -1)
    span_ends = offsets[1:][np.diff(offsets) > 0] - 1
    while len(span_ends):
        labels = score_gaps[span_ends].argmax(axis=1)
        span_starts = backpointers[span_ends, labels]
        label_by_start[span_starts] = labels
        span_ends = span_starts[~is_seq_start[span_starts]] - 1
    starts = np.flatnonzero(label_by_start >= 0)
    return starts, label_by_start[starts]


def _compute_score_gaps(
    scores: np.ndarray, transition_scores: np.ndarray
) -> np.ndarray:
    """Compute the best path score for each row and label, relative to that row's maximum.

    Rows are split into contiguous lanes that are processed in lockstep from a speculative initial
    state. A lane is recomputed whenever the previous lane's final state differs from its initial
    state, so the result is exact. The initial state typically affects only the first few rows, so
    two passes are usually enough.
    """
    n_lanes = len(scores) // LANE_STEPS + 1
    n_labels = scores.shape[1]
    padding = n_lanes * LANE_STEPS - len(scores)
    lane_scores = np.pad(scores, ((0, padding), (0, 0))).reshape(
        n_lanes, LANE_STEPS, n_labels
    )
    transition_scores = np.pad(transition_scores, (0, padding)).reshape(
        n_lanes, LANE_STEPS
    )
    score_gaps = np.empty_like(lane_scores)
    initial_states = np.zeros((n_lanes, n_labels), scores.dtype)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        state = initial_states[stale_lanes].T
        steps = lane_scores[stale_lanes].transpose(1, 2, 0).copy()
        for step, transition_score in zip(
            steps, transition_scores[stale_lanes].T.copy(), strict=True
        ):
            step += np.maximum(state, transition_score)
            step -= step.max(axis=0)
            state = step
        score_gaps[stale_lanes] = steps.transpose(2, 0, 1)
        next_lanes = stale_lanes[stale_lanes < n_lanes - 1] + 1
        stale_lanes = next_lanes[
            (initial_states[next_lanes] != score_gaps[next_lanes - 1, -1]).any(axis=1)
        ]
        initial_states[stale_lanes] = score_gaps[stale_lanes - 1, -1]
    return score_gaps.reshape(-1, n_labels)[: len(scores)]
