"""Incremental Parquet tables with exactly-once commits, whose cost scales with batch size rather than table size.

A table is partitioned by month or by a hash of its key. Each batch is written to its own folder and is committed
by an empty marker file that names that folder. A failure at any point leaves the previous version readable, and
an already committed batch is skipped. A partition that accumulates too many folders is compacted into one; other
partitions are left untouched.

Each table supports one writer at a time. An instance sees the batches committed before it was opened, and its own.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, struct
from pyspark.sql.types import StructType

from kinseg.operators.local import create_local_df
from kinseg.operators.relational import get_latest_per_key, null_safe_join_condition
from kinseg.session import cached
from kinseg.sources.files import Folder, escape_glob

FOLDERS_PER_PART = 16
_MARKERS = "_commits"
_LAYOUT = "_layout.json"
_PART = "part"


def partition_by_month(column: str) -> str:
    """Return a SQL expression that partitions by the month of a date or timestamp column."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


def partition_by_hash(spark: SparkSession, *keys: str) -> str:
    """Return a SQL expression that hashes ``keys`` into ``spark.sql.shuffle.partitions`` partitions."""
    return f"int(pmod(xxhash64({', '.join(keys)}), {spark.conf.get('spark.sql.shuffle.partitions')}))"


class _Commit(NamedTuple):
    version: str
    attempt: str
    batch: str

    @property
    def folder(self) -> str:
        return f"commit={self.version}-{self.attempt}"


class _CommittedTable:
    """Base class that manages the data folders and commit markers for both table types.

    ``division`` is the SQL partition expression, fixed by the table's first commit. Files are sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        division: str = "0",
        order: Sequence[str] = (),
        folders_per_part: int = FOLDERS_PER_PART,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._schema = StructType.fromDDL(schema)
        self._order = order
        self._folders_per_part = folders_per_part
        self._commits = [
            _Commit(*marker.split("+")) for marker in self._folder.names(_MARKERS)
        ]
        self._division, self._live = division, {}
        if self._commits:
            self._division, manifest = json.loads(
                self._folder.read_text(f"{self._commits[-1].folder}/{_LAYOUT}")
            )
            self._live = {int(part): folders for part, folders in manifest.items()}

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits]

    def parts(self, df: DataFrame | None = None) -> list[int]:
        """Return all partition IDs in the table, or those that the rows of ``df`` map to."""
        return sorted(
            self._live
            if df is None
            else df.agg(collect_set(expr(self._division))).first()[0]
        )

    def obsolete_folders(self) -> list[str]:
        """Return the partition folders superseded by compaction, for a retention job to remove."""
        live_paths = {path for paths in self._live.values() for path in paths}
        folders = [
            name
            for commit in self._commits[:-1]
            for name in (commit.folder, f"_rewritten/{commit.folder}")
        ]
        return [
            self._folder.path(path)
            for name in folders
            for path in self._listed(name).values()
            if path not in live_paths
        ]

    def _listed(self, folder: str) -> dict[int, str]:
        names = (
            name for name in self._folder.names(folder) if name.startswith(f"{_PART}=")
        )
        return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    @contextmanager
    def _arranged(
        self, df: DataFrame, partition_columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield ``df`` ready for writing. With a sort order, each partition is clustered into few tasks and sorted."""
        sort_columns = (*partition_columns, *self._order)
        if not self._order:
            yield df
        elif df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            yield df.hint("rebalance", *partition_columns).sortWithinPartitions(
                *sort_columns
            )
        else:
            # Without AQE, as in any stateful stream, Spark ignores the rebalance hint and each task would write a file
            # per partition. Range partitioning still splits large partitions; its sampling pass reads from the cache.
            with cached(df) as cached_df:
                yield cached_df.repartitionByRange(*sort_columns).sortWithinPartitions(
                    *sort_columns
                )

    def _write(
        self, df: DataFrame, folder: str, outer_columns: Sequence[str] = ()
    ) -> None:
        """Write ``df`` partitioned first by ``outer_columns``, then by the table's partition expression."""
        schema = StructType(
            [*self._schema, *(df.schema[name] for name in outer_columns)]
        )
        partition_columns = (*outer_columns, _PART)
        partitioned_df = (
            df.select(*schema.names).to(schema).withColumn(_PART, expr(self._division))
        )
        with self._arranged(partitioned_df, partition_columns) as output_df:
            output_df.write.partitionBy(*partition_columns).parquet(
                self._folder.path(folder)
            )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _commit(self, write_batch: Callable[[str], None], batch: str) -> None:
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_', '.' and '-': {batch!r}"
            )
        if batch in self.batches():
            return
        commit = _Commit(f"{len(self._commits):010}", uuid.uuid4().hex, batch)
        write_batch(commit.folder)
        new_folders = self._listed(commit.folder)
        manifest = self._live | {
            part: [*self._live.get(part, ()), path]
            for part, path in new_folders.items()
        }
        if parts_to_compact := [
            part for part in new_folders if len(manifest[part]) > self._folders_per_part
        ]:
            compacted_df = self._compacted(
                self._scan(
                    [path for part in parts_to_compact for path in manifest.pop(part)]
                )
            )
            compacted_folder = f"_rewritten/{commit.folder}"
            self._write(compacted_df, compacted_folder)
            manifest |= {
                part: [path] for part, path in self._listed(compacted_folder).items()
            }
        self._folder.write_text(
            f"{commit.folder}/{_LAYOUT}", json.dumps([self._division, manifest])
        )
        self._folder.mark(f"{_MARKERS}/{'+'.join(commit)}")
        self._commits.append(commit)
        self._live = manifest

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *[escape_glob(self._folder.path(folder)) for folder in folders]
        )

    def _scan_parts(self, parts: Iterable[int] | None) -> DataFrame:
        selected_parts = self._live if parts is None else parts
        return self._scan(
            [path for part in selected_parts for path in self._live.get(part, ())]
        )

    def _scan_batch(self, batch: str) -> DataFrame:
        return self._scan(
            [commit.folder for commit in self._commits if commit.batch == batch]
        )


class BatchLog(_CommittedTable):
    """An append-only table that commits each named batch exactly once."""

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df``, unless a batch with this name is already committed."""
        self._commit(partial(self._write, df), batch)

    def prepare(self, df: DataFrame, batch_column: str) -> Callable[[str], None]:
        """Stage several batches in one pass and return a function that commits one of them by name.

        ``batch_column`` holds each row's batch name. A staged batch is not visible until it is committed.
        """
        staging_path = f"_staging/{uuid.uuid4().hex}"
        self._write(df, staging_path, [batch_column])
        staged_names = self._folder.names(staging_path)

        def move_staged_batch(batch: str, folder: str) -> None:
            if (name := f"{batch_column}={batch}") in staged_names:
                self._folder.move(f"{staging_path}/{name}", folder)

        return lambda batch: self._commit(partial(move_staged_batch, batch), batch)

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._scan_parts(parts)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows appended by ``batch``."""
        return self._scan_batch(batch)


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per key, including null keys, that supports batch upserts and deletes.

    Each batch writes only the changed rows, and reads return the latest version of each key. The partition
    expression ``division`` may reference only key columns, and defaults to a hash of all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        division: str | None = None,
        folders_per_part: int = FOLDERS_PER_PART,
    ):
        versioned_schema = f"{schema}, _deleted boolean, _version long"
        super().__init__(
            spark,
            root,
            versioned_schema,
            division or partition_by_hash(spark, *keys),
            keys,
            folders_per_part,
        )
        self.keys = tuple(keys)
        self.columns = self._schema.names[:-2]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._current(self._live, lambda df: df)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows inserted or updated by ``batch``, as of that commit."""
        return self._scan_batch(batch).filter("NOT _deleted").select(*self.columns)

    def lookup(
        self, keys_df: DataFrame, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys_df``, which contains some or all of the key columns.

        Only the partitions that ``keys_df`` maps to are scanned, or ``parts`` if given. Other keys are filtered out
        before deduplicating by version, so a small batch shuffles only its own keys.
        """
        join_condition = null_safe_join_condition("stored", "wanted", keys_df.columns)
        return self._current(
            self.parts(keys_df) if parts is None else parts,
            lambda df: df.alias("stored").join(
                keys_df.alias("wanted"), join_condition, "left_semi"
            ),
        )

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Insert or replace the rows in ``df``, which must have one row per key."""
        self._apply(df.withColumn("_deleted", lit(False)), batch)

    def merge(
        self, df: DataFrame, batch: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df``, which must have one row per key, into the table.

        ``combine`` receives the union of ``df`` and the stored rows with matching keys, and returns one row per key.
        """
        if not self._live:
            self.upsert(df, batch)
        elif batch not in self.batches():
            with cached(df) as incoming_df:
                self.upsert(
                    combine(
                        self.lookup(incoming_df.select(*self.keys)).unionByName(
                            incoming_df
                        )
                    ),
                    batch,
                )

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch: str) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the inserts, updates and deletes."""
        join_sides = [
            df.select(*self.keys, struct(*self.columns).alias("row")).alias(side)
            for side, df in (("old", old_df), ("new", new_df))
        ]
        before, after = col("old.row"), col("new.row")
        changes = (
            join_sides[0]
            .join(
                join_sides[1], null_safe_join_condition("old", "new", self.keys), "full"
            )
            .filter(~before.eqNullSafe(after))
            .select(
                coalesce(after, before).alias("row"), after.isNull().alias("_deleted")
            )
        )
        self._apply(changes.select("row.*", "_deleted"), batch)

    def _current(
        self, parts: Iterable[int], filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest rows in the given partitions. Partitions stored in a single folder need no shuffle."""
        parts = self._live.keys() & parts
        uncompacted_parts = {part for part in parts if len(self._live[part]) > 1}
        df = filter_rows(self._scan_parts(parts - uncompacted_parts)).filter(
            "NOT _deleted"
        )
        if uncompacted_parts:
            df = df.unionByName(
                self._compacted(filter_rows(self._scan_parts(uncompacted_parts)))
            )
        return df.select(*self.columns)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, "_version").filter("NOT _deleted")

    def _apply(self, changes: DataFrame, batch: str) -> None:
        versioned_df = changes.withColumn(
            "_version", lit(len(self._commits)).cast("long")
        )
        self._commit(partial(self._write, versioned_df), batch)
