"""Exceptions that callers may want to handle separately."""


class NoGamesError(RuntimeError):
    """The input contains no games that the job can use."""


class CountMismatchError(RuntimeError):
    """A count reconciliation failed, so the job's output cannot be trusted."""


class NotConvergedError(RuntimeError):
    """A model fit reached its iteration limit without converging, so it has no result."""
