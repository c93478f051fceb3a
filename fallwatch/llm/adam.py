"""The Adam optimiser (Kingma and Ba, 2015), for the small models that are fitted on bounded samples."""

from collections.abc import Sequence

import numpy as np

_BETAS = 0.9, 0.999


class Adam:
    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one Adam update to the parameters in place."""
        self._steps += 1
        beta1, beta2 = _BETAS
        for parameter, gradient, (m, v) in zip(
            self._parameters, gradients, self._moments
        ):
            m += (1 - beta1) * (gradient - m)
            v += (1 - beta2) * (gradient * gradient - v)
            parameter -= (
                learning_rate
                * (m / (1 - beta1**self._steps))
                / (np.sqrt(v / (1 - beta2**self._steps)) + 1e-8)
            )
