"""Settings for a training run."""

from dataclasses import dataclass

from playrank.defaults import RANK


@dataclass(frozen=True)
class AlsSettings:
    """Settings for alternating least squares without bias terms. With `implicit`, ratings are confidence weights.

    Training is deterministic for the same ratings and settings, regardless of row order, data size or cluster.

    The "blocks" `solver` fits the same model as Spark ML's ALS with the given number of `blocks`: the random
    initialization depends on both the block count and the seed. The number of tasks is derived from the ratings, and
    all of a user's ratings go to one task. If they do not fit, use "sums", which is several times slower but
    aggregates a key's rows across partitions and needs no blocks.
    """

    rank: int = RANK
    iterations: int = 20
    regularisation: float = 0.2
    seed: int = 5
    implicit: bool = False
    blocks: int = 8
    solver: str = "blocks"

    def __post_init__(self):
        if self.solver not in ("blocks", "sums"):
            raise ValueError(f"the solver is 'blocks' or 'sums', not {self.solver!r}")
