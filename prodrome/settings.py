"""The prediction target and the defaults shared by all jobs."""

from dataclasses import dataclass

HEART_FAILURE = "428.0"

DAY_MS = 86_400_000
YEAR_GAP_MS = 365 * DAY_MS
# About 17 days: one year in milliseconds after 32-bit integer overflow. Established heart-failure
# results depend on this value. Pass YEAR_GAP_MS to predict a full year ahead.
DEFAULT_GAP_MS = 1_471_228_928

DEFAULT_SEED = 12345
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Target:
    """The diagnosis to predict, and the required gap between a patient's history cutoff and onset."""

    code: str = HEART_FAILURE
    gap_ms: int = DEFAULT_GAP_MS

    def __post_init__(self) -> None:
        if not self.code:
            raise ValueError("A missing code can't be the target.")
        if self.gap_ms < 0:
            raise ValueError("A negative gap would show the outcome to the learners.")


DEFAULT_TARGET = Target()
