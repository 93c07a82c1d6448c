"""Executor-side Viterbi decoding of Arrow batches for ``sequence_model``."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A cue is a prefix of a token's feature string. This length selects the entire string.
FULL_LENGTH = 2**31 - 1
# The feature view that holds the previous token's label, and its value for the first token.
PREVIOUS_LABEL = "previous_label"
SENTENCE_START = "sentence start"

# Interpolation weight of the label prior in the transition probabilities. It stops unfamiliar
# context, such as after stop-word removal, from overriding an unambiguous word.
_CONTEXT_FREE_SHARE = 0.03
# Bounds memory use: a Viterbi step holds up to one score per sentence and label pair.
_SCORES_PER_STEP = 1 << 21


class Decoder:
    """Labels sentences from ``counts``; ``lengths`` lists each view's prefix lengths in order."""

    def __init__(
        self, counts: pa.Table, labels: list[str], lengths: Mapping[str, Sequence[int]]
    ):
        self._labels = pa.array(labels)
        counts = counts.append_column(
            "label_no", pc.index_in(counts["label"], self._labels)
        )

        def filter_counts(view: str, length: int) -> pa.Table:
            return counts.filter(
                (pc.field("view") == view) & (pc.field("length") == length)
            )

        self._cues = {
            view: {n: filter_counts(view, n) for n in lengths[view]} for view in lengths
        }
        prev_labels = pa.array([*self._labels.to_pylist(), SENTENCE_START])
        transitions = self._seen(
            filter_counts(PREVIOUS_LABEL, FULL_LENGTH), prev_labels
        )
        self._prior = (transitions.sum(axis=0) + 1) / (
            transitions.sum() + len(self._labels)
        )
        transitions = (transitions + self._prior) / (
            transitions.sum(axis=1, keepdims=True) + 1
        )
        self._transitions = np.log(
            transitions + _CONTEXT_FREE_SHARE * (self._prior - transitions)
        )
        self._catch_up = compute_pruning_bounds(self._transitions)

    def decode(self, sentences: pa.StructArray) -> pa.ListArray:
        """Predict labels for sentences given as one array of feature strings per view."""
        lengths = sentences.field(0).value_lengths().fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        view_scores = [
            self._evidence(view, sentences.field(view).flatten()) for view in self._cues
        ]
        label_ids = np.zeros(offsets[-1], dtype=np.int64)
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        batch_size = min(1024, max(1, _SCORES_PER_STEP // len(self._labels) ** 2))
        for start in range(0, len(longest_first), batch_size):
            batch = longest_first[start : start + batch_size]
            # Order the batch's tokens by position: all first tokens, then all second tokens, etc.
            n_active = np.searchsorted(-lengths[batch], -np.arange(lengths[batch[0]]))
            token_indices = np.concatenate(
                [offsets[batch[:n]] + pos for pos, n in enumerate(n_active)]
            )
            emissions = sum(
                scores[indices[token_indices]] for scores, indices in view_scores
            )
            steps = np.split(emissions, np.cumsum(n_active)[:-1])
            label_ids[token_indices] = np.concatenate(
                viterbi(steps, self._transitions, self._catch_up)
            )
        return pa.ListArray.from_arrays(offsets, self._labels.take(label_ids))

    def _evidence(self, view: str, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log emission scores by distinct feature and label, and each token's row index."""
        distinct = features.fill_null("").dictionary_encode()
        probs = self._prior
        for length, counts in self._cues[view].items():
            prefixes = pc.utf8_slice_codeunits(
                distinct.dictionary, 0, length
            ).dictionary_encode()
            label_counts = self._seen(counts, prefixes.dictionary)
            indices = prefixes.indices.to_numpy()
            # Witten-Bell smoothing: prefixes with more distinct labels get a larger backoff weight.
            n_distinct = np.maximum(np.sign(label_counts).sum(axis=1, keepdims=True), 1)
            total = label_counts.sum(axis=1, keepdims=True) + n_distinct
            probs = (label_counts / total)[indices] + (n_distinct / total)[
                indices
            ] * probs
        return np.log(probs / self._prior + 1e-30), distinct.indices.to_numpy()

    def _seen(self, counts: pa.Table, cues: pa.Array) -> np.ndarray:
        """Return the co-occurrence counts of the distinct ``cues`` (rows) and labels (columns)."""
        indices = pc.index_in(counts["cue"], cues).fill_null(len(cues)).to_numpy()
        label_counts = np.zeros((len(cues) + 1, len(self._labels)), dtype=np.float32)
        label_counts[indices, counts["label_no"].to_numpy()] = counts["n"].to_numpy()
        return label_counts[:-1]


def compute_pruning_bounds(transitions: np.ndarray) -> np.ndarray:
    """Return the maximum one-step score gain of each label (column) over the best label (row).

    A label that trails by more cannot be on an optimal path, so it is safe to prune.
    """
    label_transitions = transitions[:-1]
    return np.array(
        [(label_transitions - row).max(axis=1) for row in label_transitions]
    )


def viterbi(
    emissions: list[np.ndarray], transitions: np.ndarray, pruning_bounds: np.ndarray
) -> list[np.ndarray]:
    """Return the best labels per position, given emission scores for the sentences active there.

    Sentences must be sorted by descending length. ``transitions`` holds log-probabilities indexed
    by previous label, with a final row for the start of a sentence.
    """
    label_transitions = transitions[:-1]
    scores = [emissions[0] + transitions[-1]]
    for emission in emissions[1:]:
        prev = scores[-1][: len(emission)]
        is_candidate = prev + pruning_bounds[prev.argmax(axis=1)] >= prev.max(
            axis=1, keepdims=True
        )
        sentence_idx, label_idx = np.nonzero(is_candidate)
        candidate_scores = (
            prev[sentence_idx, label_idx, None] + label_transitions[label_idx]
        )
        sentence_offsets = np.searchsorted(sentence_idx, np.arange(len(prev)))
        scores.append(
            np.maximum.reduceat(candidate_scores, sentence_offsets) + emission
        )
    path = [scores.pop().argmax(axis=1)]
    for score in reversed(scores):
        score[: len(path[-1])] += label_transitions.T[path[-1]]
        path.append(score.argmax(axis=1))
    return path[::-1]
