"""Crash-safe commit protocol for replacing the files in a directory.

A run stages its files under ``_runs``, which Parquet readers ignore, and then writes a commit record
listing the files they replace. Only then are the old files swapped for the new ones::

    clean_flights/part-....parquet                      current data files
    clean_flights/_runs/00000002.json                   commit record of the second run
    clean_flights/_runs/2-5f1c9a0e/replaced/part-....   replaced files, retained for rollback

A run that fails before writing its commit record has no effect. If it fails afterwards, the next job
to open the directory completes the swap. Files from earlier jobs are never overwritten or deleted.
"""

import json
import logging
import posixpath
import threading
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import SparkSession

from airledger.sources.files import Folder, escape_glob

logger = logging.getLogger(__name__)

# Prevents a reader from recovering a swap that is still in progress on another thread, such as a streaming query's.
_SWAP_LOCK = threading.Lock()


class Run(NamedTuple):
    """An attempt to write the next version, with ``draft`` as its staging directory."""

    number: int
    name: str
    draft: Folder


class VersionStore:
    """Manages the versions of a dataset or model directory. Assumes only one job uses it at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.folder = Folder(spark, path)
        self._finished: dict[str | None, dict] = {None: {}}

    def current(self) -> dict:
        """Return the latest commit record, or an empty dict if nothing has been published."""
        name = self.folder.last("_runs/*.json")
        if name not in self._finished:
            self._finish(name, self.folder.read_text(name))
        return self._finished[name]

    def require_current(self) -> dict:
        """Return the latest commit record, raising ``FileNotFoundError`` if there is none."""
        if not (record := self.current()):
            raise FileNotFoundError(f"nothing has been published at {self.folder.path}")
        return record

    def new_run(self, base_record: dict) -> Run:
        """Start a run for the version after ``base_record``."""
        version = base_record.get("number", 0) + 1
        name = f"{version}-{uuid.uuid4().hex[:12]}"
        return Run(
            version, name, Folder(self._spark, f"{self.folder.path}/_runs/{name}/new")
        )

    def commit(self, run: Run, old_paths: Collection[str], **metadata) -> None:
        """Replace ``old_paths`` with the run's staged files. Fails if another job committed concurrently."""
        record = {
            "number": run.number,
            "run": run.name,
            "replaces": self._as_folders(set(old_paths)),
            **metadata,
        }
        name = f"_runs/{run.number:08d}.json"
        record_json = json.dumps(record, indent=1)
        self.folder.create_text(name, record_json)
        self._finish(name, record_json)
        logger.info("published version %d of %s", run.number, self.folder.path)

    def _as_folders(self, paths: set[str]) -> list[str]:
        """Collapse paths that cover a whole directory into that directory, so that it is not left behind empty."""
        parents = set(map(posixpath.dirname, paths)) - {""}
        covered_dirs = {
            parent
            for parent in parents
            if paths.issuperset(self.folder.glob(f"{escape_glob(parent)}/*"))
        }
        remaining_paths = {
            path for path in paths if posixpath.dirname(path) not in covered_dirs
        }
        return (
            self._as_folders(remaining_paths | covered_dirs)
            if covered_dirs
            else sorted(paths)
        )

    def _finish(self, name: str, record_json: str) -> None:
        record = json.loads(record_json)
        with _SWAP_LOCK:
            if not self.folder.has(done_marker := f"_runs/{record['run']}/done"):
                self._exchange(record["run"], record["replaces"])
                self.folder.make_folder(done_marker)
        self._finished[name] = record

    def _exchange(self, run: str, old_paths: list[str]) -> None:
        for path in old_paths:
            self.folder.move(path, f"_runs/{run}/replaced/{path}")
        staging_prefix = f"_runs/{run}/new/"
        pending = self.folder.glob(f"{staging_prefix}[!_]*")
        while pending:
            if self.folder.has(
                target := (path := pending.pop()).removeprefix(staging_prefix)
            ):
                pending += self.folder.glob(f"{escape_glob(path)}/*")
            else:
                self.folder.move(path, target)
