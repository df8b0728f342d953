"""Viterbi decoding of word labels with a constant penalty for switching labels."""

from typing import NamedTuple

import numpy as np

LANE_WORDS = 64


class Spans(NamedTuple):
    """Ordered spans of consecutive words with the same label. Word indices are global across all texts."""

    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray


def decode_best_spans(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> Spans:
    """Decode each text's Viterbi path, maximizing the total score minus ``penalty`` per label switch.

    Args:
        scores: Integer scores with one row per label and one column per word.
        offsets: The index of each text's first word, followed by the end of the last text.
        penalty: The cost of switching labels. Ties prefer keeping the current label, then the lowest label index.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    text_starts = offsets[non_empty]
    ends = offsets[non_empty + 1]
    deficits = _compute_score_deficits(scores, text_starts, penalty)
    is_span_start = np.roll(deficits < -penalty, 1, axis=1)
    is_span_start[:, text_starts] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(scores.shape[1], dtype=np.int32), axis=1
    )

    spans = [np.empty((3, 0), np.int64)]
    while len(ends):
        labels = deficits[:, ends - 1].argmax(axis=0)
        starts = backpointers[labels, ends - 1]
        spans.append(np.stack([starts, ends, labels]))
        ends = starts[starts > text_starts]
        text_starts = text_starts[starts > text_starts]
    all_spans = np.concatenate(spans, axis=1)
    return Spans(*all_spans[:, np.argsort(all_spans[0])])


def _compute_score_deficits(
    scores: np.ndarray, text_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute the best path score for each label and word, relative to the best score of any label at that word.

    Looping word by word would be slow, so the words are split into lanes and vectorized across them, starting from a
    guessed state. A lane is recomputed if its initial state differs from the previous lane's final state. Deficits are
    clipped at the penalty before each step, so this almost always converges to the exact result in two passes.
    """
    num_labels, num_words = scores.shape
    num_lanes = num_words // LANE_WORDS + 1
    padded = np.pad(scores, [(0, 0), (0, num_lanes * LANE_WORDS - num_words)])
    emissions = np.ascontiguousarray(
        padded.reshape(num_labels, num_lanes, LANE_WORDS).transpose(2, 0, 1)
    )
    lower_bounds = np.full(num_lanes * LANE_WORDS, -penalty, scores.dtype)
    lower_bounds[text_starts] = 0
    lower_bounds = lower_bounds.reshape(num_lanes, LANE_WORDS).T

    deficits = np.empty_like(emissions)
    initial_states = np.zeros((num_labels, num_lanes), scores.dtype)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        for step_scores, lower_bound in zip(
            lane_scores, lower_bounds.take(stale_lanes, axis=1)
        ):
            step_scores += np.maximum(state, lower_bound)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        deficits[:, :, stale_lanes] = lane_scores
        stale_lanes = (
            np.flatnonzero((initial_states[:, 1:] != deficits[-1, :, :-1]).any(axis=0))
            + 1
        )
        initial_states[:, 1:] = deficits[-1, :, :-1]
    return deficits.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
