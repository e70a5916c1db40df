"""Settings shared by the ranking operators and jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Defaults of the ranking: reset term, absolute stop threshold and round cap.
DEFAULT_RESET = 0.15
DEFAULT_TOL = 30.0
DEFAULT_MAX_ITER = 25


@dataclass(frozen=True)
class RankSettings:
    """Stop rule and reset term of one ranking run.

    The loop runs round after round while the largest rank change is at least
    ``tol``; it stops at the first round whose change is below ``tol`` (or null,
    when two consecutive rounds are empty), or at round ``max_iter``.  ``tol=0``
    therefore means "run to the cap" and ``max_iter=0`` returns the seed ranks.
    """

    tol: float = DEFAULT_TOL
    max_iter: int = DEFAULT_MAX_ITER
    reset: float = DEFAULT_RESET
    backlinks: bool = True

    def __post_init__(self) -> None:
        if not (isinstance(self.tol, (int, float)) and math.isfinite(self.tol) and self.tol >= 0):
            raise ValueError(f"tol must be a finite number >= 0, got {self.tol!r}")
        if isinstance(self.max_iter, bool) or not isinstance(self.max_iter, int) or self.max_iter < 0:
            raise ValueError(f"max_iter must be an integer >= 0, got {self.max_iter!r}")
        if not (math.isfinite(self.reset) and 0.0 <= self.reset <= 1.0):
            raise ValueError(f"reset must lie in [0, 1], got {self.reset!r}")


@dataclass(frozen=True)
class SkewPolicy:
    """How hot keys (nodes with very many edges) are split off from shuffle joins.

    A key is hot when it carries at least ``max(min_rows, ceil(total / max_keys))``
    rows.  By pigeonhole there are then at most ``max_keys`` hot keys, so the hot
    key list, and any per-key value looked up for it, has a proven size bound and
    may be broadcast.  Rows of hot keys are joined against that broadcast table
    where they sit, so no single task receives a hot key's rows through a shuffle.
    """

    max_keys: int = 100_000
    min_rows: int = 100_000

    def threshold(self, total_rows: int) -> int:
        return max(int(self.min_rows), -(-int(total_rows) // int(self.max_keys)), 1)
