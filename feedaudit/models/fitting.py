"""Shared convergence check, so iterative fits never stop silently at the iteration limit."""

# Spark estimators require a limit. Fits take tens of iterations, so this is only a safeguard.
RUNAWAY_ITERATIONS = 10_000


class NotConvergedError(RuntimeError):
    """Raised when a fit stops before reaching its convergence tolerance."""


def require_converged(iterations: int, limit: int, model_name: str) -> None:
    """Raise :class:`NotConvergedError` if a fit reached its iteration limit."""
    if iterations >= limit:
        raise NotConvergedError(
            f"The fit of {model_name} did not converge in {limit} iterations"
        )
