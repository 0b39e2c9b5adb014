"""The parameters of a training run."""

import math
from dataclasses import dataclass, replace

from stratafit.validation import require_int, require_non_negative, require_positive

# Target number of ratings per block in one iteration, used by :func:`choose_num_blocks`.
RATINGS_PER_BLOCK = 250_000
MIN_BLOCKS = 4


def choose_num_blocks(
    n_ratings: int, ratings_per_block: int = RATINGS_PER_BLOCK
) -> int:
    """Return the number of blocks per axis that keeps the work per task constant.

    By default this is 64 for 10**9 ratings and 2,000 for 10**12. It depends on the data size and
    not on the cluster size, so the same input produces the same model on any cluster.
    """
    require_int("ratings_per_block", ratings_per_block, low=1)
    return max(MIN_BLOCKS, math.ceil(math.sqrt(n_ratings / ratings_per_block)))


@dataclass(frozen=True)
class Settings:
    """Validated parameters of stratified stochastic gradient descent.

    Attributes:
        rank: Number of latent factors per vector.
        num_blocks: Blocks per axis, which is also the maximum training parallelism. A task holds
            the item vectors of its blocks in memory and streams the users and ratings.
        iterations: Number of strata to train on; ``num_blocks`` iterations make one epoch.
        beta: Step size decay exponent: update ``n`` uses ``step_scale * (tau0 + n) ** -beta``.
        reg: L2 regularization weight; 0 gives the plain squared loss over observed ratings.
        tau0: Offset added to the update count, which limits the initial step sizes.
        step_scale: Multiplier applied to every step size.
        seed: Seed for random initialization.
    """

    rank: int = 10
    num_blocks: int = 10
    iterations: int = 10
    beta: float = 0.8
    reg: float = 1.0
    tau0: float = 100.0
    step_scale: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        require_int("rank", self.rank, low=1)
        require_int("num_blocks", self.num_blocks, low=1, high=2**31 - 1)
        require_int("iterations", self.iterations, low=0)
        require_non_negative("beta", self.beta)
        require_non_negative("reg", self.reg)
        require_positive("tau0", self.tau0)
        require_positive("step_scale", self.step_scale)
        require_int("seed", self.seed)

    def on_grid(self, num_blocks: int) -> "Settings":
        """Return settings for a different grid size, keeping the same number of epochs."""
        iterations = math.ceil(self.iterations * num_blocks / self.num_blocks)
        return replace(self, num_blocks=num_blocks, iterations=iterations)
