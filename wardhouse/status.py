"""Mark a run as failed without raising, so that its job can still return diagnostic rows."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from enum import IntEnum

log = logging.getLogger(__name__)

_FAILURES: ContextVar[list[str]] = ContextVar("failures")


class Status(IntEnum):
    """Exit code of a run, which lets a scheduler distinguish data quality failures from job errors."""

    FINE = 0
    BLOCKED = 1
    BROKEN = 2


def mark_failed(reason: str) -> None:
    """Log the failure reason and record it in the active ``watch_failures`` context, if any."""
    log.error(reason)
    _FAILURES.get([]).append(reason)


@contextmanager
def watch_failures() -> Iterator[list[str]]:
    """Collect the failure reasons passed to ``mark_failed`` within the block."""
    token = _FAILURES.set([])
    try:
        yield _FAILURES.get()
    finally:
        _FAILURES.reset(token)
