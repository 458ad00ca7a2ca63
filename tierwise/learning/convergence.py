"""Convergence check that rejects model fits stopped by their iteration limit."""

from __future__ import annotations

import logging

logger = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """Raised when a model fit reaches its iteration limit without converging."""


def require_convergence(model_name: str, iterations: int, converged: bool) -> None:
    """Log the iteration count, or raise `ConvergenceError` if the fit did not converge."""
    if not converged:
        raise ConvergenceError(
            f"{model_name} had not converged after {iterations} steps; allow more"
        )
    logger.info("%s converged after %d steps", model_name, iterations)
