"""Exceptions raised during model fitting."""


class ConvergenceError(RuntimeError):
    """Raised when a model reaches its iteration limit without converging."""
