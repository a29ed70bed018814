"""File-based leases that provide mutual exclusion between jobs sharing only the lake's storage.

A job first writes the scope it needs to its own folder, then checks all other leases. When two
jobs conflict, at least one detects the other, backs off and retries. This requires no atomic
storage operations, only list-after-write consistency.

A running job renews its lease with a heartbeat. A killed job blocks others until its lease expires.
"""

import itertools
import json
import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from eventlake.sources import files
from eventlake.sources.scratch import OwnFolder

logger = logging.getLogger(__name__)

LEASE_TIME = timedelta(minutes=5)

# Each entry is a hierarchical resource path that covers the resource and all its descendants.
Scope = frozenset[tuple[str, ...]]
EVERYTHING: Scope = frozenset([()])

_RENEWALS_PER_LEASE = 10
_LONGEST_PAUSE_SECONDS = 2.0
_SCOPE = "SCOPE"
_ALIVE = "ALIVE"
_READY = "READY"
_PUBLISHED = "PUBLISHED"


class LeaseLostError(RuntimeError):
    """Raised when a lease was not renewed in time, so other jobs may treat it as expired."""


class Lease:
    """A job's lease on a scope, with the ``folder`` in which it stages its output.

    ``orphans`` lists the folders where interrupted jobs left ready but unpublished output for an
    overlapping scope. The holder must publish it and call ``finish`` before doing anything else.
    """

    def __init__(self, spark: SparkSession, parent: str, scope: Scope):
        self._spark = spark
        self.folder = OwnFolder(spark, parent, "job")
        self.orphans: list[str] = []
        files.write(
            spark, f"{self.folder.path}/{_SCOPE}", json.dumps(sorted(scope)).encode()
        )
        self._renewed = time.time()
        self.renew()
        self.since = files.modified_at(spark, f"{self.folder.path}/{_ALIVE}")

    def check(self) -> None:
        """Raise ``LeaseLostError`` if the lease has expired or is about to."""
        if time.time() - self._renewed > 0.8 * LEASE_TIME.total_seconds():
            raise LeaseLostError(f"the lease in {self.folder.path} has expired")

    def renew(self) -> None:
        """Extend the lease, or raise ``LeaseLostError`` if it has expired or is about to."""
        self.check()
        now = time.time()
        files.write(self._spark, f"{self.folder.path}/{_ALIVE}", b"")
        self._renewed = now

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Mark the staged output as ready. If the block fails, the next holder must publish it."""
        self.check()
        files.touch(self._spark, f"{self.folder.path}/{_READY}")
        yield
        self.folder.remove(f"{self.folder.path}/{_READY}")

    def finish(self, orphan_path: str) -> None:
        """Mark an interrupted job's output as published."""
        files.touch(self._spark, f"{orphan_path}/{_PUBLISHED}")

    def release(self) -> None:
        """Release the lease, deleting its folder unless it holds ready but unpublished output."""
        is_unfinished = _is_unfinished(self._spark, self.folder.path)
        self.folder.remove(
            f"{self.folder.path}/{_ALIVE}" if is_unfinished else self.folder.path
        )


@contextmanager
def leased(spark: SparkSession, parent: str, scope: Scope) -> Iterator[Lease]:
    """Hold a lease on ``scope`` for a ``with`` block, coordinating with the jobs under ``parent``."""
    lease = _acquire(spark, parent, scope)
    stop_event = threading.Event()

    def run_heartbeat() -> None:
        while not stop_event.wait(LEASE_TIME.total_seconds() / _RENEWALS_PER_LEASE):
            try:
                lease.renew()
            except (Py4JJavaError, LeaseLostError) as error:
                logger.warning("could not renew a lease: %s", error)

    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        yield lease
        lease.check()
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.release()


def _acquire(spark: SparkSession, parent: str, scope: Scope) -> Lease:
    for attempt in itertools.count(1):
        lease = Lease(spark, parent, scope)
        holders, required_scope = [], scope
        for other_folder in files.list_children(spark, parent).keys() - {
            lease.folder.path
        }:
            renewed_at = files.modified_at(spark, f"{other_folder}/{_ALIVE}")
            is_running = (
                renewed_at is not None and lease.since - renewed_at < LEASE_TIME
            )
            if is_running or _is_unfinished(spark, other_folder):
                other_scope = _read_scope(spark, other_folder)
                if _covers_any(scope, other_scope) or _covers_any(other_scope, scope):
                    (holders if is_running else lease.orphans).append(other_folder)
                    required_scope = (
                        required_scope if is_running else required_scope | other_scope
                    )
        if not holders and required_scope == scope:
            return lease
        lease.release()
        scope = required_scope
        if holders:
            level = logging.INFO if attempt == 1 else logging.DEBUG
            logger.log(level, "waiting for the job in %s", holders[0])
            time.sleep(random.uniform(0, min(0.1 * attempt, _LONGEST_PAUSE_SECONDS)))


def _is_unfinished(spark: SparkSession, folder: str) -> bool:
    is_ready, is_published = (
        files.exists(spark, f"{folder}/{marker}") for marker in (_READY, _PUBLISHED)
    )
    return is_ready and not is_published


def _read_scope(spark: SparkSession, folder: str) -> Scope:
    """Read a job's declared scope, conservatively assuming ``EVERYTHING`` if it is unreadable."""
    scope_json = files.read(spark, f"{folder}/{_SCOPE}")
    return frozenset(map(tuple, json.loads(scope_json))) if scope_json else EVERYTHING


def _covers_any(scope: Scope, other_scope: Scope) -> bool:
    return any(
        path[:depth] in scope for path in other_scope for depth in range(len(path) + 1)
    )
