"""A bidirectional GRU with attention pooling, its backward pass, and the Adam optimiser.

Inputs have shape (step, window, feature). Both directions run in one loop, stacked on a leading
axis. Hidden states are stored as (unit, window) so that every operation vectorises over long rows.
"""

from __future__ import annotations

import numpy as np

from eventlens.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return random initial weights. One input feature should be constant, to act as gate bias."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        name: param.astype(np.float32)
        for name, param in {**weights, "bias": np.zeros(1)}.items()
    }


class ForwardPass:
    """A forward pass over a batch of windows. ``mask`` is true for non-padding steps."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ) -> None:
        seq_len, batch_size, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._weights, self._gates = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step].swapaxes(1, 2)
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
            )
            np.add(candidate, update * (state - candidate), out=self._states[step + 1])
            if training:
                self._gates.append(
                    (reset, update, candidate, hidden_proj[:, :hidden_size])
                )

        self._joined = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(mask, weights["attention"] @ self._joined, -np.inf)
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._values = weights["output"] @ self._joined + weights["bias"]
        self.logits = (self._attention * self._values).sum(axis=0)

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients for the weights and inputs."""
        weights = self._weights
        d_values = self._attention * d_logits
        d_attn_scores = d_values * (self._values - self.logits)
        gradients = {
            "input": np.zeros_like(weights["input"]),
            "recurrent": np.zeros_like(weights["recurrent"]),
            "attention": np.einsum("suw,sw->u", self._joined, d_attn_scores),
            "output": np.einsum("suw,sw->u", self._joined, d_values),
            "bias": d_logits.sum(keepdims=True),
        }
        d_joined = weights["attention"][:, None] * d_attn_scores[:, None]
        d_joined += weights["output"][:, None] * d_values[:, None]
        d_forward, d_reverse = np.split(d_joined, 2, axis=1)
        d_outputs = np.stack([d_forward, d_reverse[::-1]], axis=1)

        d_state, d_inputs = 0, np.empty_like(self._inputs)
        for step in reversed(range(len(self._gates))):
            (reset, update, candidate, hidden_proj), state = (
                self._gates[step],
                self._states[step],
            )
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_candidate, d_reset, d_update], axis=1)
            d_hidden_proj = np.concatenate(
                [d_candidate * reset, d_reset, d_update], axis=1
            )
            gradients["input"] += d_input_proj @ self._inputs[step]
            gradients["recurrent"] += d_hidden_proj @ state.swapaxes(1, 2)
            d_inputs[step] = d_input_proj.swapaxes(1, 2) @ weights["input"]
            d_state = (
                d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
            )
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with in-place updates and per-array learning rates."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]) -> None:
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._moments = {
            name: np.zeros_like([param, param]) for name, param in weights.items()
        }

    def step(self, gradients: Weights, lr_scale: float = 1.0) -> None:
        """Apply one update step, with the learning rates multiplied by ``lr_scale``."""
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            step_size = lr_scale * bias_correction * self._rates[name]
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
