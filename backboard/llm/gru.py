"""A bidirectional GRU (Cho et al., 2014) for per-byte classification, implemented in NumPy.

Text windows are processed in batches. Arrays have shape ``[position, ..., window]``, and the two
directions are stacked on one axis, so that each time step takes only a few matrix operations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from backboard.llm.batches import lengths_to_offsets

EMBEDDING_SIZE = 8
TRAINING_WINDOW = 48
TRAINING_BATCH = 128
LEARNING_RATE = 0.04


class ByteGru(NamedTuple):
    """Model weights.

    ``inward`` (input-to-hidden) and ``recurrent`` (hidden-to-hidden) hold the update gate, reset gate and
    candidate state weights of each direction. ``outward`` and ``prior`` are the output weights and bias.
    """

    embedding: np.ndarray
    inward: np.ndarray
    recurrent: np.ndarray
    outward: np.ndarray
    prior: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, hidden: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize random weights. The first input feature starts as a constant that biases update gates toward 0."""
        shapes = [
            (256, EMBEDDING_SIZE),
            (2, 3 * hidden, EMBEDDING_SIZE),
            (2, 3 * hidden, hidden),
            (2, n_classes, hidden),
        ]
        weights = [
            rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
            for shape in shapes
        ]
        network = cls(*weights, np.zeros((n_classes, 1), np.float32))
        network.embedding[:, 0], network.inward[:, :hidden, 0] = 1, -1
        return network

    def probabilities(
        self, byte_ids: np.ndarray, mask: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return class probabilities of shape ``[position, class, window]``, with 0 where ``mask`` is false.

        If given, ``tape`` collects the per-step activations that :meth:`gradients` needs.
        """
        hidden = self.recurrent.shape[-1]
        dtype = self.recurrent.dtype
        state = np.zeros((2, hidden, byte_ids.shape[1]), dtype)
        logits = np.empty((len(byte_ids), 2, len(self.prior), byte_ids.shape[1]), dtype)
        for step, (step_ids, step_mask) in enumerate(
            zip(
                _stack_bidirectional(byte_ids), _stack_bidirectional(mask.astype(dtype))
            )
        ):
            embedded = self.embedding.take(step_ids, axis=0).mT
            input_proj = self.inward @ embedded
            hidden_proj = self.recurrent @ state
            gates = _sigmoid(input_proj[:, : 2 * hidden] + hidden_proj[:, : 2 * hidden])
            update = gates[:, :hidden]
            reset = gates[:, hidden:]
            recurrent_term = hidden_proj[:, 2 * hidden :]
            update *= step_mask[:, None]
            candidate = reset * recurrent_term
            candidate += input_proj[:, 2 * hidden :]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= update
            state += prev_state
            np.matmul(self.outward, state, out=logits[step])
            if tape is not None:
                tape.append(
                    (
                        embedded,
                        prev_state,
                        update,
                        reset,
                        recurrent_term,
                        candidate,
                        state,
                    )
                )
        probs = logits[:, 0] + logits[::-1, 1] + self.prior
        probs -= probs.max(axis=1, keepdims=True)
        np.exp(probs, out=probs)
        probs *= mask[:, None] / probs.sum(axis=1, keepdims=True)
        return probs

    def gradients(
        self, byte_ids: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> "ByteGru":
        """Compute gradients of the mean cross-entropy over non-padding bytes, by backpropagation through time."""
        tape = []
        d_logits = self.probabilities(byte_ids, mask, tape)
        d_logits[:, labels, np.arange(len(labels))] -= mask
        d_logits /= mask.sum()
        d_embedding, d_inward, d_recurrent, d_outward = (
            np.zeros_like(weights) for weights in self[:4]
        )
        d_state, d_embedded = 0, []
        for d_step_logits in _stack_bidirectional(d_logits)[::-1]:
            embedded, prev_state, update, reset, recurrent_term, candidate, state = (
                tape.pop()
            )
            d_state = d_state + self.outward.mT @ d_step_logits
            d_gated_state = d_state * update
            d_update = d_gated_state * (candidate - prev_state) * (1 - update)
            d_candidate = d_gated_state * (1 - candidate * candidate)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_outward += d_step_logits @ state.mT
            d_inward += d_input_proj @ embedded.mT
            d_recurrent += d_hidden_proj @ prev_state.mT
            d_embedded.append(self.inward.mT @ d_input_proj)
            d_state = d_state - d_gated_state + self.recurrent.mT @ d_hidden_proj
        flat_ids = _stack_bidirectional(byte_ids)[::-1].ravel()
        d_embedded = np.stack(d_embedded)
        for feature in range(d_embedding.shape[1]):
            d_embedding[:, feature] = np.bincount(
                flat_ids, d_embedded[:, :, feature].ravel(), 256
            )
        return ByteGru(
            d_embedding,
            d_inward,
            d_recurrent,
            d_outward,
            d_logits.sum(axis=(0, 2))[:, None],
        )


def train(
    texts: Sequence[bytes], labels: np.ndarray, hidden: int, steps: int, seed: int = 0
) -> ByteGru:
    """Train with Adam on random windows of non-empty texts, using class-balanced sampling. Labels are zero-based."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(lengths)
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    network = ByteGru.untrained(len(class_counts), hidden, rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        indices = rng.choice(len(texts), TRAINING_BATCH, p=sample_probs)
        starts = offsets[indices] + rng.integers(
            np.maximum(lengths[indices] - TRAINING_WINDOW, 0) + 1
        )
        gradients = network.gradients(
            *extract_windows(data, starts, offsets[indices + 1], TRAINING_WINDOW),
            labels[indices]
        )
        clip_scale = 1 / max(
            1.0, sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        )
        lr = LEARNING_RATE * min(1.0, 2 * (steps - step + 1) / steps)
        for weights, gradient, (exp_avg, exp_avg_sq) in zip(
            network, gradients, moments
        ):
            exp_avg += 0.1 * (clip_scale * gradient - exp_avg)
            exp_avg_sq += 0.01 * (np.square(clip_scale * gradient) - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width`` bytes from each start as ``[position, window]``, and a mask that is false past the text's end."""
    positions = starts + np.arange(width)[:, None]
    return data.take(positions, mode="clip"), positions < ends


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
