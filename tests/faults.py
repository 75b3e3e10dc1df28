"""Fault injection for failing a job at a specific step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

_FAILURE_MESSAGE = "made to die by the test"


@contextmanager
def inject_failure(
    owner: object, method: str, after: bool, call: int = 1
) -> Iterator[None]:
    """Patch `owner.method` to raise from call number `call` onward, and assert that the block fails.

    If `after` is true, the original method runs before the exception is raised.
    """
    original = getattr(owner, method)
    call_counter = count(1)

    def call_with_failure(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, call_with_failure)
        yield
