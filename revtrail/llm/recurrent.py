"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays use the axis order (step, direction, feature, batch), omitting axes that do not apply. Both directions are
computed in the same matrix multiplications, and each gate is a contiguous block.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(
    rng: np.random.Generator, input_dim: int, hidden_dim: int, attention_dim: int
) -> Weights:
    """Initialize random weights and zero biases for a network with the given dimensions."""

    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_weights(2, 3 * hidden_dim, input_dim),
        "recurrent": sample_weights(2, 3 * hidden_dim, hidden_dim),
        "bias": np.zeros((2, 3 * hidden_dim, 1), np.float32),
        "attention": sample_weights(attention_dim, 2 * hidden_dim),
        "context": sample_weights(1, attention_dim),
        "output": sample_weights(2 * hidden_dim),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over a batch of sequences, with activations cached for backpropagation.

    Attributes:
        logits: Output logit for each sequence.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
    ):
        """Run the network on ``inputs`` (step, feature, batch), attending only where ``attention_mask`` is true."""
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        num_steps, _, batch_size = inputs.shape
        hidden_dim = self._hidden = weights["recurrent"].shape[-1]
        self._states = np.zeros(
            (num_steps + 1, 2, hidden_dim, batch_size), inputs.dtype
        )
        self._gates = []
        for step, state in enumerate(self._states[:-1]):
            x_proj = weights["input"] @ self._inputs[step] + weights["bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * hidden_dim] + h_proj[:, : 2 * hidden_dim])
            reset = gates[:, :hidden_dim]
            update = gates[:, hidden_dim:]
            candidate_h_proj = h_proj[:, 2 * hidden_dim :]
            candidate = np.tanh(x_proj[:, 2 * hidden_dim :] + reset * candidate_h_proj)
            self._states[step + 1] = candidate + update * (state - candidate)
            self._gates.append((reset, update, candidate_h_proj, candidate))

        self._annotations = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["attention"] @ self._annotations)
        scores = np.where(
            attention_mask[:, None], weights["context"] @ self._keys, -np.inf
        )
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._shares = exp_scores / exp_scores.sum(axis=0)
        self._votes = weights["output"][None] @ self._annotations
        self._pooled_vote = (self._shares * self._votes).sum(axis=0)[0]
        self.logits = self._pooled_vote + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights, hidden_dim = self._weights, self._hidden
        d_step_logits = self._shares * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled_vote)
        d_keys = weights["context"].T * d_scores * (1 - self._keys**2)
        d_annotations = (
            weights["output"][:, None] * d_step_logits + weights["attention"].T @ d_keys
        )
        d_outputs = np.stack(
            [d_annotations[:, :hidden_dim], d_annotations[::-1, hidden_dim:]], axis=1
        )

        d_x_proj, d_h_proj, d_state = [], [], 0
        for step in reversed(range(len(self._gates))):
            reset, update, candidate_h_proj, candidate = self._gates[step]
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_x_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = d_state * update + weights["recurrent"].mT @ d_h_proj[-1]
        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])

        d_inputs = weights["input"].mT @ d_x_proj
        d_weights = {
            "input": (d_x_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ self._states[:-1].mT).sum(axis=0),
            "bias": d_x_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": (d_keys @ self._annotations.mT).sum(axis=0),
            "context": (d_scores @ self._keys.mT).sum(axis=0),
            "output": (d_step_logits @ self._annotations.mT).sum(axis=0)[0],
            "output_bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba) with the default decay rates."""

    rate: float
    _steps: int = 0
    _moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def update(self, weights: Weights, gradients: Weights) -> None:
        """Apply one Adam step to the weights in place."""
        self._steps += 1
        step_size = self.rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in gradients.items():
            exp_avg, exp_avg_sq = self._moments.get(name, (0, 0))
            exp_avg, exp_avg_sq = self._moments[name] = (
                0.9 * exp_avg + 0.1 * grad,
                0.999 * exp_avg_sq + 0.001 * grad**2,
            )
            weights[name] -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
