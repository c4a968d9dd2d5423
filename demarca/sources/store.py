"""Append-only Parquet storage: changes add folders, which are never rewritten or deleted."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demarca.operators.balance import skew_join
from demarca.workspace import list_completed_folders, write_with_success_marker


class AlreadyStoredError(RuntimeError):
    """Raised when a write with ``overwrite=False`` conflicts with an existing key."""


class _Load(NamedTuple):
    version: int
    kind: str
    tag: str
    path: str


class StoredTable:
    """A merge-on-read table in which each load replaces all earlier rows for its ``key`` values.

    Each load is a plain Parquet write to a new folder, committed by Spark's ``_SUCCESS`` marker.
    An interrupted write therefore leaves the table unchanged, readers never see a partial load,
    a load writes only its own rows, and no atomic rename is required. Concurrent writers are not
    supported. Keys must not be null. Without a key, loads simply append rows.

    A load whose ``tag`` is already committed is skipped, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self._loads())

    def has_tag(self, tag: str) -> bool:
        return any(load.tag == tag for load in self._loads())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later loads do not affect the returned DataFrame."""
        if not (loads := self._live_loads()):
            raise FileNotFoundError(f"No table is stored at {self.path}.")
        df = self._scan(loads).filter("NOT _cleared")
        columns = df.drop("_version", "_cleared").columns
        if self.key and len(loads) > 1:
            changes_df = self._scan(loads[1:])
            latest_versions_df = changes_df.groupBy(*self.key).agg(
                F.max("_version").alias("_newest")
            )
            df = skew_join(df, latest_versions_df, self.key, "left")
            df = df.filter("_version >= zeroifnull(_newest)")
        return df.select(columns)

    def read_tagged(self, tag: str) -> DataFrame:
        """Return the rows written by the load with the given ``tag``."""
        df = self._scan([load for load in self._loads() if load.tag == tag])
        return df.filter("NOT _cleared").drop("_version", "_cleared")

    def load(
        self,
        df: DataFrame,
        covers: DataFrame | None = None,
        overwrite: bool = True,
        tag: str | None = None,
    ) -> None:
        """Upsert ``df`` by key, also deleting existing rows for the keys in ``covers``."""
        if tag and self.has_tag(tag):
            return
        changes_df = df.withColumn("_cleared", F.lit(False))
        if covers is not None:
            tombstones_df = covers.select(*self.key, F.lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if not overwrite and self.exists():
            conflicts_df = skew_join(
                self.read(), changes_df.select(*self.key).distinct(), self.key, "semi"
            )
            if conflict := conflicts_df.select(*self.key).first():
                raise AlreadyStoredError(
                    f"{self.path} already holds {conflict.asDict()}."
                )
        self._write(changes_df, "part", tag or "")

    def replace_all(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._write(df.withColumn("_cleared", F.lit(False)), "whole", "")

    def compact(self, beyond: int = 1) -> None:
        """Compact the live loads into one if there are more than ``beyond`` of them."""
        if len(self._live_loads()) > beyond:
            self.replace_all(self.read())

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need, for use by a retention policy."""
        live_loads = self._live_loads()
        return [
            load.path for load in self._loads() if load.version < live_loads[0].version
        ]

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        version = max((load.version for load in self._loads()), default=0) + 1
        df = df.withColumn("_version", F.lit(version))
        write_with_success_marker(
            df, f"{self.path}/{version:08d}-{kind}-{uuid.uuid4().hex[:8]}-{tag}"
        )
        self._schema = df.schema

    def _loads(self) -> list[_Load]:
        loads = []
        for path in list_completed_folders(self.spark, self.path):
            version, kind, _, tag = path.rpartition("/")[2].split("-", 3)
            loads.append(_Load(int(version), kind, tag, path))
        return sorted(loads)

    def _live_loads(self) -> list[_Load]:
        loads = self._loads()
        base_version = max(
            (load.version for load in loads if load.kind == "whole"), default=0
        )
        return [load for load in loads if load.version >= base_version]

    def _scan(self, loads: Sequence[_Load]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(load.path for load in loads))
        self._schema = df.schema
        return df
