"""Exactly-once Parquet output for ``foreachBatch``.

Each attempt to write a micro-batch goes to a new directory and is committed by creating an empty marker file. Nothing
is overwritten or renamed. Readers therefore never see a partial micro-batch, even on object stores, and a committed
micro-batch that is replayed after a failure is not written again.
"""

import logging
import secrets
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowtable.plans.storage import Location

logger = logging.getLogger(__name__)

MICRO_BATCH_COLUMN = "_delivery"

# IDs of the attempts this process has committed and not yet deleted. It never deletes any others.
_made_here: set[int] = set()


@dataclass(frozen=True)
class Delivery:
    """A committed micro-batch. ``facts`` holds integer metadata encoded in the name of its commit marker."""

    number: int
    attempt: int
    facts: dict[str, int]

    @property
    def marker(self) -> str:
        """The file name of the commit marker."""
        fields = {"number": self.number, "attempt": self.attempt, **self.facts}
        return "_".join(f"{name}={value}" for name, value in fields.items())

    @classmethod
    def from_marker(cls, marker: str) -> "Delivery":
        """Parse a file name produced by :attr:`marker`."""
        fields = {
            name: int(value)
            for name, value in (field.split("=") for field in marker.split("_"))
        }
        return cls(fields.pop("number"), fields.pop("attempt"), fields)


class MicroBatchStore:
    """A directory with one Parquet table per micro-batch. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._markers = self._root / "_finished"
        self._written_schema: StructType | None = None

    def finished(self, before: int | None = None) -> list[Delivery]:
        """Return the committed micro-batches in ID order.

        The writer passes ``before`` to get those with a lower ID. These come from its in-memory commit list, so a
        long-running job does not list the directory for every micro-batch.
        """
        if before is None:
            return self._list()
        return [commit for commit in self._known if commit.number < before]

    def write(
        self,
        df: DataFrame,
        micro_batch_id: int,
        compute_metadata: Callable[[DataFrame], dict[str, int]] | None = None,
        partition_by: Sequence[str] = (),
    ) -> Delivery:
        """Write a micro-batch idempotently. ``compute_metadata`` derives its ``facts`` from the written rows."""
        commits = self.finished(before=micro_batch_id + 1)
        if commits and commits[-1].number == micro_batch_id:
            # An upstream stateful operator commits its state only when its output is consumed.
            df.write.format("noop").mode("append").save()
            return commits[-1]
        commit = Delivery(micro_batch_id, secrets.randbits(62), {})
        df.write.partitionBy(*partition_by).parquet(self._table(commit).path)
        self._written_schema = df.schema
        if compute_metadata:
            commit.facts.update(compute_metadata(self.read([commit])))
        (self._markers / commit.marker).make_empty_file()
        self._known.append(commit)
        _made_here.add(commit.attempt)
        return commit

    def read(
        self, commits: Sequence[Delivery], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given commits, with each row's micro-batch ID in the ``_delivery`` column."""
        if not commits:
            raise LookupError(f"nothing has been published to {self._root.path} yet")
        paths = [self._table(commit).path for commit in commits]
        df = self._root.spark.read.load(
            paths, "parquet", schema or self._written_schema, basePath=self._root.path
        )
        return df.drop("_attempt")

    def discard_before(self, micro_batch_id: int, since: int = 0) -> None:
        """Delete this process's commits with IDs in ``[since, micro_batch_id)``, even from before a query restart.

        Commits left by an earlier process are not deleted. They are logged once and never read again.
        """
        start, end = (
            bisect_left(self._known, bound, key=lambda entry: entry.number)
            for bound in (since, micro_batch_id)
        )
        superseded, self._known[start:end] = self._known[start:end], []
        for commit in superseded:
            if commit.attempt not in _made_here:
                logger.info(
                    "%s is superseded and can be removed", self._attempt(commit).path
                )
                continue
            _made_here.remove(commit.attempt)
            for location in (self._markers / commit.marker, self._attempt(commit)):
                file_system, path = location.resolve()
                file_system.delete(path, True)

    @cached_property
    def _known(self) -> list[Delivery]:
        return self._list()

    def _list(self) -> list[Delivery]:
        commits_by_id = {
            commit.number: commit
            for commit in map(Delivery.from_marker, self._markers.names())
        }
        return [
            commits_by_id[micro_batch_id] for micro_batch_id in sorted(commits_by_id)
        ]

    def _attempt(self, commit: Delivery) -> Location:
        return self._root / f"_attempt={commit.attempt}"

    def _table(self, commit: Delivery) -> Location:
        return self._attempt(commit) / f"{MICRO_BATCH_COLUMN}={commit.number}"
