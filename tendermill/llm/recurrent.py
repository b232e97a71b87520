"""A NumPy implementation of a bidirectional GRU with attention pooling, backpropagation and the Adam optimiser.

Batches have shape (step, feature, sequence), which keeps each gate contiguous in memory within a time step.
"""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]

DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_dim: int, hidden_dim: int, attention_dim: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialise the weights for `hidden_dim` units in each direction."""
    shapes = {
        "attention": (attention_dim, 2 * hidden_dim),
        "context": (attention_dim,),
        "output": (2 * hidden_dim,),
    }
    weights = {"output_bias": np.zeros(1)}
    for direction in DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * hidden_dim, input_dim),
            f"{direction}_state": (3 * hidden_dim, hidden_dim),
        }
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_dim, 1))
    weights |= {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over one batch. `logits` holds one logit per sequence."""

    def __init__(self, weights: Weights, inputs: np.ndarray, training: bool = False):
        self._weights, self._inputs = weights, inputs
        self._hidden = len(weights["output"]) // 2
        self._tapes = {direction: [] for direction in DIRECTIONS} if training else None
        self._states = np.empty(
            (len(inputs), 2 * self._hidden, inputs.shape[2]), inputs.dtype
        )
        for direction, states in zip(DIRECTIONS, np.split(self._states, 2, axis=1)):
            self._recur(direction, states)

        self._keys = np.tanh(weights["attention"] @ self._states)
        attn_scores = weights["context"] @ self._keys
        self._shares = np.exp(attn_scores - attn_scores.max(axis=0))
        self._shares /= self._shares.sum(axis=0)
        self._pooled = np.einsum("ts,tfs->fs", self._shares, self._states)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        d_pooled = np.outer(weights["output"], d_logits)
        d_attn_weights = np.einsum("fs,tfs->ts", d_pooled, self._states)
        d_attn_scores = self._shares * (
            d_attn_weights - (self._shares * d_attn_weights).sum(axis=0)
        )
        d_keys = (
            weights["context"][:, None] * d_attn_scores[:, None] * (1 - self._keys**2)
        )
        d_states = self._shares[:, None] * d_pooled + weights["attention"].T @ d_keys
        gradients = {
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
            "context": np.einsum("tks,ts->k", self._keys, d_attn_scores),
            "attention": _sum_outer_products(d_keys, self._states),
        }
        d_inputs = np.zeros_like(self._inputs)
        for (direction, order), d_direction_states in zip(
            DIRECTIONS.items(), np.split(d_states, 2, axis=1)
        ):
            d_x_proj, gradients[f"{direction}_state"] = self._recur_back(
                direction, d_direction_states[order]
            )
            gradients[f"{direction}_input"] = _sum_outer_products(
                d_x_proj, self._inputs[order]
            )
            gradients[f"{direction}_bias"] = d_x_proj.sum(axis=(0, 2))[:, None]
            d_inputs[order] += weights[f"{direction}_input"].T @ d_x_proj
        return gradients, d_inputs

    def _recur(self, direction: str, states: np.ndarray) -> None:
        w_input, w_state, bias = (
            self._weights[f"{direction}_{suffix}"]
            for suffix in ("input", "state", "bias")
        )
        hidden_dim = self._hidden
        order = DIRECTIONS[direction]
        state = np.zeros_like(states[0])
        for step_input, new_state in zip(self._inputs[order], states[order]):
            x_proj = w_input @ step_input
            h_proj = w_state @ state
            x_proj += bias
            gates = sigmoid(x_proj[: 2 * hidden_dim] + h_proj[: 2 * hidden_dim])
            update = gates[:hidden_dim]
            reset = gates[hidden_dim:]
            candidate_proj = h_proj[2 * hidden_dim :]
            candidate = np.tanh(x_proj[2 * hidden_dim :] + reset * candidate_proj)
            if self._tapes:
                self._tapes[direction].append(
                    (state, update, reset, candidate_proj, candidate)
                )
            state = np.add(state, update * (candidate - state), out=new_state)

    def _recur_back(
        self, direction: str, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning gradients for the per-step input projections and recurrent weights."""
        h_prev, update, reset, candidate_proj, candidate = map(
            np.stack, zip(*self._tapes[direction])
        )
        candidate_deriv = update * (1 - candidate**2)
        gate_derivs = [
            (candidate - h_prev) * update * (1 - update),
            candidate_deriv * candidate_proj * reset * (1 - reset),
        ]
        d_x_proj = np.stack([*gate_derivs, candidate_deriv], axis=1)
        d_h_proj = np.stack([*gate_derivs, candidate_deriv * reset], axis=1)

        steps, _hidden_dim, batch_size = d_states.shape
        w_state_t = self._weights[f"{direction}_state"].T
        d_state = 0
        for step in reversed(range(steps)):
            d_state = d_state + d_states[step]
            d_x_proj[step] *= d_state
            d_h_proj[step] *= d_state
            d_state = d_state * (1 - update[step]) + w_state_t @ d_h_proj[step].reshape(
                -1, batch_size
            )
        return d_x_proj.reshape(steps, -1, batch_size), _sum_outer_products(
            d_h_proj.reshape(steps, -1, batch_size), h_prev
        )


class Adam:
    """Adam optimiser that updates the weights in place."""

    MEAN_DECAY, SQUARE_DECAY, FLOOR = 0.9, 0.99, 1e-6

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self.FLOOR)
            )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of the feature vectors over all time steps and sequences."""
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
