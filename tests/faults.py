"""Inject a fault at a chosen write to simulate a node failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(target: object, method_name: str, arg_substring: str) -> Iterator[None]:
    """Patch a method to raise when its positional arguments contain ``arg_substring``, and expect the block to fail."""
    original = getattr(target, method_name)

    def fail_on_match(*args, **kwargs):
        if arg_substring in repr(args):
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    with patch.object(target, method_name, fail_on_match), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
