"""Viterbi decoding of word sequences with a fixed penalty for each label transition."""

import numpy as np

_BLOCK_SIZE = 128


def decode_best_spans(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span on the Viterbi path, in word order.

    ``scores`` is an integer array of shape (labels, words) covering many concatenated texts, and
    ``is_text_start`` marks the first word of each. Ties are broken by fewer transitions, then by
    the lower label.
    """
    path_scores = _forward_pass(
        scores, np.where(is_text_start, 0, -penalty).astype(scores.dtype)
    )
    is_span_start = is_text_start | (np.roll(path_scores, 1, axis=1) < -penalty)
    word_indices = np.arange(len(is_text_start), dtype=np.int32)
    span_start = np.maximum.accumulate(np.where(is_span_start, word_indices, 0), axis=1)

    # Backtrack through all texts at once, one span per iteration.
    label_at_start = np.full(len(is_text_start), -1)
    ends = np.flatnonzero(np.roll(is_text_start, -1))
    while len(ends):
        labels = path_scores[:, ends].argmax(axis=0)
        starts = span_start[labels, ends]
        label_at_start[starts] = labels
        ends = starts[~is_text_start[starts]] - 1
    starts = np.flatnonzero(label_at_start >= 0)
    return starts, label_at_start[starts]


def _forward_pass(scores: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and word, relative to that word's best label.

    The recurrence is vectorized across blocks of words, starting from guessed initial states.
    Blocks whose initial state was wrong are recomputed until convergence. This takes few passes
    because clipping at the floor removes a path's dependence on its initial state. The result is
    identical to a sequential pass.
    """
    n_labels, n_words = scores.shape
    n_blocks = -(-n_words // _BLOCK_SIZE)
    padding = n_blocks * _BLOCK_SIZE - n_words
    emissions = np.pad(scores, ((0, 0), (0, padding))).reshape(
        n_labels, n_blocks, _BLOCK_SIZE
    )
    floors = np.pad(floors, (0, padding)).reshape(n_blocks, _BLOCK_SIZE)
    path_scores = np.empty_like(emissions)
    initial_states = np.zeros((n_labels, n_blocks), scores.dtype)
    stale_blocks = np.arange(n_blocks)
    while len(stale_blocks):
        steps = emissions[:, stale_blocks].transpose(2, 0, 1).copy()
        state = initial_states[:, stale_blocks]
        for step, floor in zip(steps, floors[stale_blocks].T.copy()):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        path_scores[:, stale_blocks] = steps.transpose(1, 2, 0)
        final_states = path_scores[:, :-1, -1]
        stale_blocks = (
            np.flatnonzero((initial_states[:, 1:] != final_states).any(axis=0)) + 1
        )
        initial_states[:, 1:] = final_states
    return path_scores.reshape(n_labels, n_blocks * _BLOCK_SIZE)[:, :n_words]
