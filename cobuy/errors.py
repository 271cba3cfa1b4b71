"""Exceptions that callers can handle."""

from __future__ import annotations


class CobuyError(Exception):
    """Base class for the errors raised by this package."""


class MalformedLineError(CobuyError):
    """Raised in strict mode for a line that lenient mode would skip or quarantine."""


class OutputExistsError(CobuyError):
    """The output directory already exists and ``overwrite`` is not set."""


class RunMismatchError(CobuyError):
    """A saved run cannot be resumed because it used different settings or input."""


class SharedFolderError(CobuyError):
    """No directory shared by all executors is configured for staging intermediate tables."""


class ConcurrentCommitError(CobuyError):
    """Another writer committed to the table store concurrently."""


class IncompleteErasureError(CobuyError):
    """The tables were updated, but erased rows may remain in the superseded ``paths``."""

    def __init__(self, paths: list[str]) -> None:
        self.paths = paths
        super().__init__(
            "remove these superseded folders of earlier runs, then repeat the erasure:\n"
            + "\n".join(paths)
        )


def require_at_least(minimum: int, **arguments: float | None) -> None:
    """Raise ``ValueError`` if any keyword argument is below ``minimum``, ignoring None."""
    for name, value in arguments.items():
        if value is not None and value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")
