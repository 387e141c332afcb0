"""Fault injection helpers that fail a job immediately before or after a load is published to its table."""

from contextlib import contextmanager
from unittest import mock

import pytest

from geoterms.sources.files import Storage


@contextmanager
def _inject_rename_failure(fragment: str, published: bool):
    original_rename = Storage.rename

    def failing_rename(storage, staged, target):
        if published or fragment not in target:
            original_rename(storage, staged, target)
        if fragment in target:
            raise OSError("stopped for the test")

    with mock.patch.object(Storage, "rename", failing_rename), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def stopped_before_publishing(fragment: str = ""):
    """Inject and expect a failure after staging, but before publishing, a load whose path contains ``fragment``."""
    return _inject_rename_failure(fragment, published=False)


def stopped_after_publishing(fragment: str = ""):
    """Inject and expect a failure immediately after publishing a load whose path contains ``fragment``."""
    return _inject_rename_failure(fragment, published=True)


@contextmanager
def stopped_after_renames(count: int):
    """Inject and expect a failure after ``count`` file or directory renames."""
    original_rename = Storage.rename
    completed_renames = []

    def failing_rename(storage, staged, target):
        completed_renames.append(original_rename(storage, staged, target))
        if len(completed_renames) == count:
            raise RuntimeError("stopped for the test")

    with mock.patch.object(Storage, "rename", failing_rename), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
