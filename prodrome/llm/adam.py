"""Adam optimiser and weight initialisation shared by the two small neural networks."""

import numpy as np

Weights = dict[str, np.ndarray]

_BETA1 = 0.9
_BETA2 = 0.999


def init_weights(shapes: dict[str, tuple[int, ...]], seed: int) -> Weights:
    """Sample weights from a normal distribution scaled by 1/sqrt(fan-in); names ending in ``bias`` get zeros."""
    rng = np.random.default_rng(seed)
    return {
        name: rng.normal(
            0, 0 if name.endswith("bias") else shape[0] ** -0.5, shape
        ).astype(np.float32)
        for name, shape in shapes.items()
    }


class Adam:
    """Adam with decoupled weight decay (AdamW; Loshchilov and Hutter, 2019). Updates a copy of the weights."""

    def __init__(self, weights: Weights, weight_decay: float = 0.0):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._decay, self._steps = weight_decay, 0

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        step_size = rate * (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        for name, gradient in gradients.items():
            weight = self.weights[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            # Add an epsilon so the moment estimates of unused weights don't decay into slow subnormal floats.
            gradient = gradient + 1e-15
            first_moment += (1 - _BETA1) * (gradient - first_moment)
            second_moment += (1 - _BETA2) * (gradient * gradient - second_moment)
            weight *= 1 - rate * self._decay
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
