"""Fault injection helpers to crash a job at a chosen point and detect which files it modified."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_at(monkeypatch, owner, name, call=1, afterwards=False):
    """Patch `owner.name` to raise `SimulatedCrash` before call number `call`, or after it if `afterwards` is set."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, crashing_wrapper)
        yield


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
