"""A Parquet table that supports appends and upserts in numbered batches."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlex.sources.files import read_parquet, write_parquet
from ledgerlex.sources.filesystem import ManagedFolders, glob
from ledgerlex.sources.literals import create_small_df

_BATCH = "batch"
_COMPACTED = "compacted"


@dataclass(frozen=True)
class BatchTable:
    """A table of batches stored as ``<path>/batch=<n>``, each visible only once committed.

    Writes are idempotent per batch number: rewriting a batch overwrites it, so an interrupted
    load can be retried without losing or duplicating rows. Earlier batches are never modified,
    so write cost scales with the batch size, not the table size. With a ``key``, batches are
    upserts merged on read: their rows replace all earlier rows with the same key. Without one,
    batches are appended. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    _made: ManagedFolders = field(
        default_factory=ManagedFolders, init=False, repr=False, compare=False
    )

    def last_number(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return max(self._complete(_BATCH) + self._complete(_COMPACTED), default=-1)

    def write(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Write ``df`` as ``batch_no``, which defaults to the latest committed batch plus one."""
        if batch_no is None:
            batch_no = self.last_number() + 1
        self._write(df, _BATCH, batch_no)

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single batch."""
        return read_parquet(self.spark, self._folder(_BATCH, batch_no), self.schema)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        compactions = [
            batch_no for batch_no in self._complete(_COMPACTED) if batch_no < before
        ]
        batches = [batch_no for batch_no in self._complete(_BATCH) if batch_no < before]
        last_compacted = max(compactions, default=-1)
        folders = [self._folder(_COMPACTED, last_compacted)] if compactions else []
        folders += [
            self._folder(_BATCH, batch_no)
            for batch_no in batches
            if batch_no > last_compacted
        ]
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        base_df = read_parquet(self.spark, folders[0], self.schema)
        change_folders = folders[1:]
        if not change_folders:
            return base_df
        reader = self.spark.read.schema(
            StructType(base_df.schema.fields[:]).add(_BATCH, "long")
        )
        return self._apply(
            base_df, reader.option("basePath", self.path).parquet(*change_folders)
        )

    def compact(self, through: int | None = None) -> None:
        """Compact batches up to and including ``through`` (default: all) for faster reads.

        Superseded folders are retained until the next compaction so in-flight reads can finish.
        They are then deleted if this instance created them; folders from earlier runs are kept.
        """
        through = self.last_number() if through is None else through
        batches = self._complete(_BATCH)
        compactions = self._complete(_COMPACTED)
        last_compacted = max(compactions, default=-1)
        if through not in batches or through <= last_compacted:
            return
        self._write(self.read(before=through + 1), _COMPACTED, through)
        expired_folders = [
            self._folder(_BATCH, batch_no)
            for batch_no in batches
            if batch_no <= last_compacted
        ]
        for folder in expired_folders + [
            self._folder(_COMPACTED, batch_no) for batch_no in compactions[:-1]
        ]:
            self._made.remove(self.spark, folder)

    def _write(self, df: DataFrame, prefix: str, batch_no: int) -> None:
        self._made.make(self.spark, self._folder(prefix, batch_no))
        write_parquet(df, self._folder(prefix, batch_no), self.partition_by)

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.key:
            join_condition = [
                base_df[name].eqNullSafe(changes_df[name]) for name in self.key
            ]
            base_df = base_df.join(changes_df, join_condition, "left_anti")
            recency_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc(_BATCH))
            )
            changes_df = changes_df.withColumn("_age", recency_rank).filter(
                F.col("_age") == 1
            )
        return base_df.unionByName(changes_df.select(*base_df.columns))

    def _folder(self, prefix: str, batch_no: int) -> str:
        return f"{self.path}/{prefix}={batch_no}"

    def _complete(self, prefix: str) -> list[int]:
        success_markers = glob(self.spark, f"{self.path}/{prefix}=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in success_markers
        )
