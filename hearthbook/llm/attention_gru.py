"""A bidirectional GRU (Cho et al., 2014) with attention pooling and a single output.

Arrays use a batch-last layout, so each time step is one matrix product over all windows. Both
directions are computed together along an axis of length two.
"""

from typing import NamedTuple

import numpy as np

from hearthbook.llm.adam import Parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_network(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise the network parameters. Gate rows are ordered reset, update, candidate."""

    def random_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": random_weights(2, 3 * hidden_size, input_size),
        "recurrent": random_weights(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": random_weights(2 * hidden_size),
        "readout": np.zeros(2 * hidden_size, np.float32),
        "bias": np.zeros(1, np.float32),
    }


class _StepCache(NamedTuple):
    before: np.ndarray
    echo: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    proposal: np.ndarray


class ForwardPass:
    """Computes ``logits`` for a batch of windows with shape (time steps, input size, batch size)."""

    def __init__(
        self, network: Parameters, inputs: np.ndarray, for_training: bool = False
    ):
        hidden_size = network["recurrent"].shape[-1]
        self._network, self._steps = network, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype
        )
        for step, step_inputs in enumerate(self._inputs):
            input_proj = network["input"] @ step_inputs + network["gate_bias"]
            hidden_proj = network["recurrent"] @ states[step]
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            states[step + 1] = candidate + update * (states[step] - candidate)
            if for_training:
                self._steps.append(
                    _StepCache(
                        states[step],
                        hidden_proj[:, -hidden_size:],
                        reset,
                        update,
                        candidate,
                    )
                )

        self._outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        scores = network["attention"] @ self._outputs
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        # The readout is linear, so it can be applied before the states are pooled.
        self._votes = network["readout"] @ self._outputs
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + network["bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Return the parameter and input gradients, computed by backpropagation through time."""
        network = self._network
        d_values = self._attention * d_logits
        d_scores = d_values * (self._votes - self._pooled)
        d_outputs = (
            network["readout"][:, None] * d_values[:, None]
            + network["attention"][:, None] * d_scores[:, None]
        )
        d_forward, d_reverse = np.split(d_outputs, 2, axis=1)

        d_state, d_input_projs, d_recurrent = 0, [], 0
        for step, d_output in zip(
            reversed(self._steps), np.stack([d_forward[::-1], d_reverse], axis=1)
        ):
            d_state = d_state + d_output
            d_candidate = d_state * (1 - step.update) * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.before - step.proposal)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.echo * step.reset * (1 - step.reset)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * step.reset], axis=1
            )
            d_input_projs.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_recurrent = d_recurrent + d_hidden_proj @ step.before.mT
            d_state = d_state * step.update + network["recurrent"].mT @ d_hidden_proj

        d_input_proj = np.stack(d_input_projs[::-1])
        d_inputs = network["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": d_recurrent,
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("thb,tb->h", self._outputs, d_scores),
            "readout": np.einsum("thb,tb->h", self._outputs, d_values),
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
