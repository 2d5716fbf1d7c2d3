"""Erase customers from stored tables and published segments, and verify that no file still contains them.

An erasure first checkpoints its customers and their logins, because erasing the links destroys that mapping. It then
rewrites each affected folder and swaps it in as a whole. The checkpoint stores digests and counts, never raw ids.
Rows are prefiltered with a Bloom filter, so only candidate matches are shuffled and compared exactly.
The whole store is scanned once before the rewrites and once after; each scan counts rows and looks for the customers.

Replaced files are deleted only if the same ``CustomerStore`` instance wrote them. The storage owner must delete those
from earlier runs: the erasure fails with an error listing them, and the same call succeeds once they are gone.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from kinseg.operators.local import create_local_df
from kinseg.operators.relational import (
    semi_join,
    null_safe_join_condition,
    skew_join,
    union_all,
)
from kinseg.operators.screen import (
    BLOOM_FILTER_SCHEMA,
    flag_possible_matches,
    build_match_all_filter,
    build_bloom_filter,
)
from kinseg.segments.outputs import SCORED_CHILDREN, SCORED_PARENTS, UNSCORED_CHILDREN
from kinseg.session import cached, map_in_parallel
from kinseg.sources import SourceError
from kinseg.sources.files import escape_glob
from kinseg.sources.schemas import STATIC_TABLES, SCHEMAS, TEXT
from kinseg.sources.sinks import Publisher, read_csv, write_csv

ID_COLUMNS = ("prnts_cstmr_id", "chldn_cstmr_id", "cstmr_id", "customer_number")
# Logs that identify a customer only by login.
LOGIN_COLUMNS = {"child_actions": "member_code", "menu_visits": "user_seq"}
LINK_TABLES = ("member_links", "app_links", "reader_links")
PII_TABLES = tuple(
    name for name in SCHEMAS if name not in (*STATIC_TABLES, "embeddings")
)
PII_OUTPUTS = {
    "scored_parents": SCORED_PARENTS,
    "scored_children": SCORED_CHILDREN,
    "unscored_children": UNSCORED_CHILDREN,
}

_SUBJECTS_SCHEMA = "subject string, is_login boolean, _digest string, _checksum int"
_PREFILTERS_SCHEMA = f"is_login boolean, {BLOOM_FILTER_SCHEMA}"
_REPORT_SCHEMA = (
    "dataset string, rows_before long, rows_after long, customers_found long"
)


class IncompleteErasureError(Exception):
    """Raised when ``folders`` still contain erased rows, or are partially written and cannot be verified."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            f"these folders may still hold erased customers: {', '.join(folders)}"
        )
        self.folders = list(folders)


def _digest(column: str) -> Column:
    return sha2(col(column).cast("string"), 256)


def _checksum(column: str) -> Column:
    """Return the hash used to prefilter rows, which is much cheaper than a digest."""
    return F.hash(col(column).cast("string"))


@dataclass(frozen=True)
class ErasureSubjects:
    """The customers to erase: ``digests`` of their ids and logins, and a Bloom filter per key type in ``screen``."""

    digests: DataFrame
    screen: DataFrame

    def sought(self) -> DataFrame:
        """Return the digests as binary, which halves their shuffle size. Null logins are excluded."""
        binary_columns = [unhex(name).alias(name) for name in ("subject", "_digest")]
        return self.digests.filter("_digest IS NOT NULL").select(
            "is_login", *binary_columns
        )

    def customers_in(self, keys: DataFrame) -> DataFrame:
        """Return each ``dataset``'s ``n_rows``, its count of matched ``customers``, and the targets ``holding`` them.

        ``keys`` is the output of ``Dataset.keys_in``, tagged with each row's source ``dataset`` and ``target``.
        """
        group_columns = ["dataset", "target", "is_login", "key"]
        counts_df = (
            self._screened(keys)
            .groupingSets([group_columns, ["dataset"]], *group_columns)
            .agg(count_if(col("place") == 0).alias("n_rows"))
            .withColumn("_digest", unhex(_digest("key")))
        )
        # A dataset's total row has a null key type and key. Matching it to an all-null row keeps this an inner join,
        # which lets Spark split skewed keys on either side.
        digests_df = self.sought()
        digests_df = digests_df.unionByName(
            create_local_df(keys.sparkSession, [(None, None, None)], digests_df.schema)
        )
        matched_df = counts_df.alias("held").join(
            digests_df.alias("sought"),
            null_safe_join_condition("held", "sought", ["is_login", "_digest"]),
        )
        return matched_df.groupBy("dataset").agg(
            F.sum(when(col("target").isNull(), col("n_rows"))).alias("n_rows"),
            count_distinct("subject").alias("customers"),
            collect_set("target").alias("holding"),
        )

    def _screened(self, keys: DataFrame) -> DataFrame:
        """Return all rows, setting ``key`` to null where the Bloom filter for its key type rules out a match."""
        flagged_df = union_all(
            flag_possible_matches(
                keys.filter(condition),
                [_checksum("key")],
                self.screen.filter(condition),
                "_suspect",
            )
            for condition in ("is_login", "NOT is_login")
        )
        return flagged_df.withColumn("key", when(col("_suspect"), col("key"))).drop(
            "_suspect"
        )


@dataclass(frozen=True)
class DatasetScanResult:
    """A dataset's counts of ``rows`` and of ``customers`` to erase, and the targets ``holding`` those customers."""

    rows: int = 0
    customers: int = 0
    holding: tuple[str, ...] = ()


@dataclass(frozen=True)
class Dataset:
    """A stored Parquet table or, if ``csv_schema`` is set, a published output with one target folder per run date."""

    name: str
    targets: tuple[str, ...]
    csv_schema: str | None = None

    @property
    def by_login(self) -> bool:
        """Whether the dataset is keyed by login rather than customer id."""
        return self.name in LOGIN_COLUMNS

    def keys_in(self, rows: DataFrame) -> DataFrame:
        """Explode each row's ids or login, including nulls, into ``key`` with its zero-based position in ``place``."""
        keys = array(
            *[col(column).cast("string") for column in self._key_columns(rows)]
        )
        return rows.select(
            lit(self.by_login).alias("is_login"), posexplode(keys).alias("place", "key")
        )

    def without(self, rows: DataFrame, subjects: ErasureSubjects) -> DataFrame:
        """Filter out rows that reference a customer to erase. Null keys never match, and duplicates are preserved."""
        key_columns = self._key_columns(rows)
        matches_key_type = col("is_login") == self.by_login
        digests_df = subjects.sought().filter(matches_key_type).select("_digest")
        prefilter_df = subjects.screen.filter(matches_key_type)
        if self.by_login:
            # Ids are already unique, but a login appears once for each customer who shares it.
            digests_df = digests_df.distinct()
        flagged_df = flag_possible_matches(
            rows,
            [_checksum(column) for column in key_columns],
            prefilter_df,
            "_suspect",
        )
        candidates_df = flagged_df.filter("_suspect")
        for column in key_columns:
            hashed_df = candidates_df.withColumn("_digest", unhex(_digest(column)))
            candidates_df = skew_join(
                hashed_df, digests_df, ["_digest"], "left_anti"
            ).drop("_digest")
        return (
            flagged_df.filter("NOT _suspect")
            .unionByName(candidates_df)
            .drop("_suspect")
        )

    def _key_columns(self, rows: DataFrame) -> list[str]:
        expected_columns = [LOGIN_COLUMNS[self.name]] if self.by_login else ID_COLUMNS
        if not (
            columns := [
                name for name in rows.columns if name.lower() in expected_columns
            ]
        ):
            raise SourceError(
                f"the stored {self.name} has none of the columns {', '.join(expected_columns)}"
            )
        return columns


class CustomerStore:
    """A folder of ``<name>.parquet`` tables and the dated outputs of ``publisher``. Supports only a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.publisher = Publisher(spark, root)
        self.folder = self.publisher.folder

    def put(self, table_name: str, rows: DataFrame) -> None:
        """Write a copy of a table to the store."""
        with self.folder.staged(f"{table_name}.parquet") as path:
            rows.write.parquet(path)

    def datasets(self) -> list[Dataset]:
        """List the stored datasets that can contain customer data."""
        tables = [Dataset(name, (f"{name}.parquet",)) for name in PII_TABLES]
        outputs = [
            Dataset(
                name,
                tuple(map(output.folder, self.publisher.dates(output))),
                output.schema,
            )
            for name, output in PII_OUTPUTS.items()
        ]
        return [
            dataset
            for dataset in (*tables, *outputs)
            if any(map(self.folder.holds, dataset.targets))
        ]

    def read(self, dataset: Dataset, *folders: str) -> DataFrame:
        """Read a whole dataset, or only the given current or replaced folders.

        Partition columns are read as strings, because Spark's type inference would drop leading zeros.
        """
        folders = folders or dataset.targets
        paths = [self.folder.path(folder) for folder in folders]
        if dataset.csv_schema:
            return read_csv(self.spark, paths, dataset.csv_schema)
        inferred_schema = self.spark.read.parquet(
            *map(escape_glob, paths), mergeSchema=True
        ).schema
        partition_columns = self._partition_columns(folders[0])
        fields = [
            StructField(field.name, TEXT) if field.name in partition_columns else field
            for field in inferred_schema
        ]
        return self.spark.read.schema(StructType(fields)).parquet(
            *map(escape_glob, paths)
        )

    def census(
        self, datasets: Sequence[Dataset], subjects: ErasureSubjects
    ) -> dict[Dataset, DatasetScanResult]:
        """Count rows and find the customers to erase, using one scan per dataset and a single shared join."""

        def read_keys(index_pair: tuple[int, int]) -> DataFrame:
            dataset_index, target_index = index_pair
            dataset = datasets[dataset_index]
            keys = dataset.keys_in(self.read(dataset, dataset.targets[target_index]))
            return keys.withColumns(
                {"dataset": lit(dataset_index), "target": lit(target_index)}
            )

        index_pairs = [
            (i, j)
            for i, dataset in enumerate(datasets)
            for j in range(len(dataset.targets))
        ]
        results = dict.fromkeys(datasets, DatasetScanResult())
        for row in subjects.customers_in(
            union_all(map_in_parallel(self.spark, read_keys, index_pairs))
        ).collect():
            dataset = datasets[row.dataset]
            results[dataset] = DatasetScanResult(
                row.n_rows,
                row.customers,
                tuple(dataset.targets[i] for i in sorted(row.holding)),
            )
        return results

    def rewrite(self, dataset: Dataset, target: str, subjects: ErasureSubjects) -> None:
        """Rewrite one folder without the customers to erase, preserving its partition columns."""
        with self.folder.staged(target) as path:
            retained_df = dataset.without(self.read(dataset, target), subjects)
            if dataset.csv_schema:
                write_csv(retained_df, path)
            else:
                retained_df.write.partitionBy(*self._partition_columns(target)).parquet(
                    path
                )

    def _partition_columns(self, folder: str) -> list[str]:
        partition_dir = next(
            (name for name in self.folder.names(folder) if "=" in name), None
        )
        return (
            [
                partition_dir.partition("=")[0],
                *self._partition_columns(f"{folder}/{partition_dir}"),
            ]
            if partition_dir
            else []
        )


class Erasure:
    """An erasure of every ``customer_id`` in ``requests_df``. Resumes an interrupted one for the same ids, if any.

    Log rows are deleted if their login is linked to a requested customer, even if shared. Relatives are not erased.
    """

    def __init__(self, store: CustomerStore, requests_df: DataFrame):
        self._store = store
        self._folder = store.folder
        self._datasets = store.datasets()
        dataset_names = {dataset.name for dataset in self._datasets}
        if not dataset_names:
            raise SourceError(f"no customer data is stored in {self._folder.root}")
        if dataset_names & LOGIN_COLUMNS.keys() and dataset_names.isdisjoint(
            LINK_TABLES
        ):
            raise SourceError(
                f"{self._folder.root} has logs, but no link table that says whose they are"
            )
        for dataset in self._datasets:
            for target in dataset.targets:
                self._folder.finish_swap(target)
        requested_ids_df = requests_df.select(
            col("customer_id").cast("string").alias("subject")
        ).dropna()
        # ``semi_join`` derives the same plan from ``requested_ids_df``, so that join also reuses this cache.
        with cached(requested_ids_df.select("subject").distinct()) as customers_df:
            customer_count, checksum = customers_df.agg(
                count("*"), F.hex(bit_xor(xxhash64(_digest("subject"))))
            ).first()
            attempts_dir = f"_erasures/{customer_count}-{checksum or 0}"
            finished_count = sum(
                self._folder.exists(f"{attempts_dir}/{attempt}/finished")
                for attempt in self._folder.names(attempts_dir)
            )
            self._notes = f"{attempts_dir}/{finished_count + 1}"
            digests_df = self._note_subjects(customers_df, requested_ids_df)
        self._subjects = ErasureSubjects(digests_df, self._note_screen(digests_df))

    def run(self) -> DataFrame:
        """Erase, verify every file, and report each dataset's row counts before and after and the customers found."""
        store = self._store
        folder = self._folder
        datasets = self._datasets
        scans_before = store.census(datasets, self._subjects)
        map_in_parallel(
            store.spark,
            lambda dataset: self._erase(dataset, scans_before[dataset]),
            datasets,
        )
        replaced_datasets = [
            replace(dataset, targets=(replaced_folder,))
            for dataset in datasets
            for target in dataset.targets
            for replaced_folder in folder.replaced(target)
        ]
        scans_after = store.census([*datasets, *replaced_datasets], self._subjects)
        if failed_folders := self._unclean_folders(scans_after.values()):
            raise IncompleteErasureError(failed_folders)
        report_rows = [
            self._report(dataset, scans_after[dataset]) for dataset in datasets
        ]
        folder.mark(f"{self._notes}/finished")
        return create_local_df(store.spark, report_rows, _REPORT_SCHEMA)

    def _note_subjects(
        self, customers_df: DataFrame, requested_ids_df: DataFrame
    ) -> DataFrame:
        """Checkpoint and return the digest and checksum of each id and login to erase, with its customer's digest."""
        checkpoint_dir = f"{self._notes}/subjects"
        if not self._folder.holds(checkpoint_dir):
            subjects_df = customers_df.withColumns(
                {"is_login": lit(False), "key": col("subject")}
            )
            for links_df in (
                self._store.read(dataset)
                for dataset in self._datasets
                if dataset.name in LINK_TABLES
            ):
                logins_df = links_df.selectExpr(
                    "string(customer_number)", "true", "string(member_code)"
                )
                subjects_df = subjects_df.unionByName(
                    semi_join(
                        logins_df.toDF(*subjects_df.columns),
                        requested_ids_df,
                        ["subject"],
                    )
                )
            hashed_columns = {
                "subject": _digest("subject"),
                "_digest": _digest("key"),
                "_checksum": _checksum("key"),
            }
            with self._folder.staged(checkpoint_dir) as path:
                subjects_df.distinct().withColumns(hashed_columns).drop(
                    "key"
                ).write.parquet(path)
        return self._store.spark.read.schema(_SUBJECTS_SCHEMA).parquet(
            escape_glob(self._folder.current(checkpoint_dir))
        )

    def _note_screen(self, digests_df: DataFrame) -> DataFrame:
        """Checkpoint and return the id and login Bloom filters. Older checkpoints without checksums get match-all filters."""
        spark = self._store.spark
        checkpoint_dir = f"{self._notes}/screen"
        if not self._folder.holds(checkpoint_dir):
            if digests_df.filter("_checksum IS NULL").isEmpty():
                prefilters_df = build_bloom_filter(
                    digests_df, "_checksum", by=["is_login"]
                )
            else:
                prefilters_df = build_match_all_filter(spark).withColumn(
                    "is_login", explode(lit([False, True]))
                )
            with self._folder.staged(checkpoint_dir) as path:
                prefilters_df.write.parquet(path)
        return spark.read.schema(_PREFILTERS_SCHEMA).parquet(
            escape_glob(self._folder.current(checkpoint_dir))
        )

    def _erase(self, dataset: Dataset, scan_before: DatasetScanResult) -> None:
        counts_dir = f"{self._notes}/before/{dataset.name}"
        if not self._folder.names(counts_dir):
            self._folder.mark(
                f"{counts_dir}/{scan_before.rows}+{scan_before.customers}"
            )
        for target in dataset.targets:
            if target in scan_before.holding:
                self._store.rewrite(dataset, target, self._subjects)
            self._folder.remove_own_leftovers(target)

    def _unclean_folders(self, scans_after: Iterable[DatasetScanResult]) -> list[str]:
        folder = self._folder
        matched_folders = [target for scan in scans_after for target in scan.holding]
        staging_folders = [
            name
            for dataset in self._datasets
            for target in dataset.targets
            for name in folder.drafts(target)
        ]
        return [folder.path(name) for name in (*matched_folders, *staging_folders)]

    def _report(
        self, dataset: Dataset, scan_after: DatasetScanResult
    ) -> tuple[str, int, int, int]:
        rows_before, customers_found = self._folder.names(
            f"{self._notes}/before/{dataset.name}"
        )[0].split("+")
        return dataset.name, int(rows_before), scan_after.rows, int(customers_found)


def erase_customers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Erase every ``customer_id`` in the Parquet table ``source`` from the tables and segments stored in ``output``.

    No customers are rescored, and all other rows are unchanged. While replaced files still contain erased rows, the
    job fails and lists their folders. Once these are deleted, rerunning the same command reports what was removed.
    """
    return Erasure(
        CustomerStore(spark, output), spark.read.parquet(escape_glob(source))
    ).run()
