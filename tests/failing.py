"""Fault injection helpers for testing job retries and restarts."""

from itertools import count
from pathlib import Path

from furrow import storage


class InjectedFailure(Exception):
    """Simulates a cluster failure or a killed process."""


def inject_failures(
    monkeypatch, target, name: str, times: int = 1, after_the_work: bool = False
) -> None:
    """Patch ``target.name`` to raise :class:`InjectedFailure` on its next ``times`` calls.

    If ``after_the_work`` is true, the original function runs before the exception is raised.
    """
    original = getattr(target, name)
    call_counter = count()

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) >= times:
            return original(*args, **kwargs)
        if after_the_work:
            original(*args, **kwargs)
        raise InjectedFailure("stopped on purpose")

    monkeypatch.setattr(target, name, failing_wrapper)


def disable_directory_renames(monkeypatch) -> None:
    """Make directory renames fail to simulate an object store, where only single files are published atomically."""
    original = storage.rename

    def rename(spark, source: str, destination: str) -> None:
        if Path(source).is_dir():
            raise OSError("folders cannot be renamed here")
        original(spark, source, destination)

    monkeypatch.setattr(storage, "rename", rename)
