"""Inject a job failure after the data files are written but before they are committed."""

import contextlib
from unittest import mock

import pytest

from airledger.sources.versions import VersionStore


@contextlib.contextmanager
def stopped_before_publishing(dataset_name):
    original_commit = VersionStore.commit

    def commit_or_fail(store, *args, **kwargs):
        if store.folder.path.endswith(f"/{dataset_name}"):
            raise RuntimeError("stopped by the test")
        original_commit(store, *args, **kwargs)

    with mock.patch.object(VersionStore, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
