"""Hyperparameters and convergence settings for SVM training."""

from dataclasses import dataclass
from typing import Literal

SQUARED_HINGE = "squared_hinge"
HINGE = "hinge"


@dataclass(frozen=True)
class SvmSettings:
    """Settings for minimizing ``|w|^2 / 2 + cost * sum(loss(1 - y * w.x))`` for each class.

    Attributes:
        cost: The weight of the total loss relative to the L2 penalty, often called C.
        bias: The value of the constant feature, whose weight is regularized like any other.
            Zero or less disables it.
        loss: ``squared_hinge``, or ``hinge``, which is more robust to label noise.
        tolerance: Training stops once the relative duality gap of every class is at most this
            value.
        max_sweeps: Training fails if it has not converged after this many passes over the shards.
        shard_entries: The maximum number of vector entries, and of weights, per task. A task
            needs about 100 bytes of Python memory for each, and several times that in the JVM.
            It affects neither the algorithm nor the tolerance.
    """

    cost: float = 1.0
    bias: float = 1.0
    loss: Literal["squared_hinge", "hinge"] = SQUARED_HINGE
    tolerance: float = 0.008
    max_sweeps: int = 1000
    shard_entries: int = 1_000_000

    def __post_init__(self) -> None:
        if self.loss not in (SQUARED_HINGE, HINGE):
            raise ValueError(f"unknown loss {self.loss!r}")
        for name in ("cost", "tolerance", "max_sweeps", "shard_entries"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")


# For jobs that compare individual scores or weights to a threshold, where small errors accumulate.
PRECISE_SETTINGS = SvmSettings(tolerance=0.002)
