"""The Adam optimiser (Kingma and Ba, 2015) for models stored as named numpy arrays."""

import numpy as np

Parameters = dict[str, np.ndarray]

_FIRST_MOMENT_DECAY = 0.8


class Adam:
    """Updates ``parameters`` in place. ``floor`` is epsilon: gradients well below it give proportional updates."""

    def __init__(
        self,
        parameters: Parameters,
        rate: float,
        floor: float = 1e-8,
        square_decay: float = 0.99,
    ):
        self._parameters = parameters
        self._rate = rate
        self._floor = floor
        self._steps = 0
        self._square_decay = square_decay
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, lr_scale: float = 1.0) -> None:
        """Apply one update, with the learning rate multiplied by ``lr_scale``."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += (1 - _FIRST_MOMENT_DECAY) * (
                gradient - self._means[name]
            )
            self._squares[name] += (1 - self._square_decay) * (
                gradient**2 - self._squares[name]
            )
            mean = self._means[name] / (1 - _FIRST_MOMENT_DECAY**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - self._square_decay**self._steps))
            self._parameters[name] -= lr_scale * self._rate * mean / (rms + self._floor)
