"""Tests for the CLI and the output files of pipeline runs and ingestion jobs."""

import csv
import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import trim

from kinseg import cli, features, ingest, plans
from kinseg.domain import DEFAULT_RUN_DATE, POPULATIONS
from kinseg.ingest.warehouse import ReconciliationError, reconcile
from kinseg.plans.drill import RunStopped, stop_at
from kinseg.plans.run import run_segmentation
from kinseg.segments.outputs import SCORED_CHILDREN
from kinseg.sources import Location, SourceConfig, SourceError, Tables, read_table
from kinseg.sources.schemas import conform_to_schema
from kinseg.sources.sinks import Publisher, write_csv
from kinseg.statements import load_statements
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_rows,
    run_duckdb_sql,
    write_table,
)

STATEMENTS = load_statements()
EXPECTED_PATHS = {
    "parents/parent_segments_2024-08-12.csv",
    "parent_centres/stnd_ymd=2024-08-12",
    "children/stnd_ymd=2024-08-12",
    "child_centres/stnd_ymd=2024-08-12",
    "child_quarantine/stnd_ymd=2024-08-12",
}


def list_published_paths(root: Path) -> set[str]:
    return {str(path.relative_to(root)) for path in root.glob("[!_]*/*")}


def get_part_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def read_csv_records(folder: Path) -> list[dict]:
    """Read the rows of all CSV part files in a folder, as a non-Spark consumer would."""
    rows = []
    for part_file in get_part_file_mtimes(folder):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_cli_runs_full_pipeline_from_csv_exports(
    spark, awkward_tables, tmp_path, capsys
):
    locations = {}
    for population in POPULATIONS:
        name = f"{population.name}.csv"
        write_csv(
            read_table(spark, awkward_tables, population.labelled_table),
            f"{tmp_path}/exports/deep/{name}",
        )
        locations[population.labelled_table] = {
            "kind": "csv",
            "address": f"{tmp_path}/exports",
            "file_name": name,
        }
    (tmp_path / "sources.json").write_text(
        json.dumps({"folder": awkward_tables, "tables": locations})
    )

    options = f"--source {tmp_path}/sources.json --run-date 2024-08-12 --output {tmp_path}/out --save {tmp_path}/sizes"
    assert cli.main(["segmentation_run", "--show-positions", *options.split()]) == 0

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sizes"),
        run_duckdb_sql(awkward_tables, STATEMENTS["segmentation_run"]),
    )
    assert list_published_paths(tmp_path / "out") == EXPECTED_PATHS
    expected_ids = run_duckdb_sql(awkward_tables, STATEMENTS["buyer_profile"])[
        "prnts_cstmr_id"
    ].to_pylist()
    assert sorted(
        row["prnts_cstmr_id"] for row in read_csv_records(tmp_path / "out/parents")
    ) == sorted(expected_ids)
    stdout = capsys.readouterr().out
    assert all(
        title in stdout
        for title in ("Labelled parent set:", "Labelled child set:", "Buyer profile:")
    )
    assert all(
        title in stdout
        for title in (
            "Centres of the parent",
            "Scored child rows",
            "Positions of the child",
        )
    )


def test_cli_reports_unreadable_source(spark, tmp_path, capsys):
    assert cli.main(["latest_point_balance", "--source", str(tmp_path)]) == 1
    assert "cannot read point_balances" in capsys.readouterr().err


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (cli.build_parser().format_help(), readme):
        assert [name for name in cli.JOBS if name not in text] == []


def test_run_writes_nothing_if_source_is_missing_or_has_no_complete_segment(
    spark, awkward_tables, tmp_path
):
    def run_with_override(table_name: str) -> None:
        source = SourceConfig(
            awkward_tables,
            {table_name: Location("parquet", f"{tmp_path}/{table_name}.parquet")},
        )
        plans.segmentation_run(spark, source, output=str(tmp_path / "out"))

    with pytest.raises(SourceError, match="book_catalog"):
        run_with_override("book_catalog")
    write_table(tmp_path, "child_training", [{"row_id": 1, "age": 3.0, "cluster": 1}])
    with pytest.raises(ValueError, match="no segment with a value for every feature"):
        run_with_override("child_training")
    assert not (tmp_path / "out").exists()


def test_interrupted_run_resumes_and_completed_run_is_recomputed(
    spark, awkward_tables, tmp_path
):
    failing_publisher = Publisher(spark, str(tmp_path), audit=stop_at(SCORED_CHILDREN))
    with pytest.raises(RunStopped):
        run_segmentation(
            Tables(spark, awkward_tables), failing_publisher, DEFAULT_RUN_DATE
        )
    assert list_published_paths(tmp_path) == EXPECTED_PATHS - {
        "children/stnd_ymd=2024-08-12"
    }
    assert get_part_file_mtimes(tmp_path / "_staging")
    parent_files = get_part_file_mtimes(tmp_path / "parents")

    expected = run_duckdb_sql(awkward_tables, STATEMENTS["segmentation_run"])
    assert_same_rows(
        plans.segmentation_run(spark, awkward_tables, output=str(tmp_path)), expected
    )
    assert list_published_paths(tmp_path) == EXPECTED_PATHS
    assert get_part_file_mtimes(tmp_path / "parents") == parent_files

    assert_same_rows(
        plans.segmentation_run(spark, awkward_tables, output=str(tmp_path)), expected
    )
    assert get_part_file_mtimes(tmp_path / "parents").keys().isdisjoint(parent_files)


def test_children_without_an_age_are_quarantined(spark, awkward_tables, tmp_path):
    scored_df = plans.child_segmentation(spark, awkward_tables, output=str(tmp_path))
    quarantined = read_csv_records(tmp_path / "child_quarantine")
    assert quarantined and all(row["age"] == "" for row in quarantined)
    assert (
        scored_df.count() + len(quarantined)
        == features.child_reading_features(spark, awkward_tables).count()
    )
    assert [
        row["cluster_label"] for row in read_csv_records(tmp_path / "child_centres")
    ] == ["-3", "0", "2", "10", "11", "99"]


def test_centres_can_be_computed_from_sample(spark, tiny_tables, tmp_path):
    plans.child_segmentation(
        spark, tiny_tables, date(2024, 5, 31), str(tmp_path), sample_size=100
    )
    labelled_count = sum(
        int(row["n_rows"])
        for row in read_csv_records(tmp_path / "child_centres/stnd_ymd=2024-05-31")
    )
    assert 80 < labelled_count <= 100


def test_run_filters_reading_activity_by_date_range(spark, tiny_tables, tmp_path):
    date_range = {"first_day": date(2024, 6, 1), "last_day": date(2024, 6, 3)}
    expected_df = features.child_reading_features(
        spark, tiny_tables, **date_range
    ).filter("age IS NOT NULL")
    assert_same_rows(
        plans.child_segmentation(spark, tiny_tables, **date_range).select(
            *expected_df.columns
        ),
        expected_df,
    )
    plans.segmentation_run(spark, tiny_tables, output=str(tmp_path), **date_range)
    scored_df = Publisher(spark, str(tmp_path)).read(SCORED_CHILDREN, DEFAULT_RUN_DATE)
    assert_same_rows(scored_df.select(*expected_df.columns), expected_df)


def test_backfill_overwrites_only_one_date_partition(spark, tiny_tables, tmp_path):
    plans.dated_output_backfill(spark, tiny_tables, output=str(tmp_path))
    partitions = [f"stnd_ymd=2024-{month}-12" for month in ("06", "07", "08")]
    assert (
        sorted(path.name for path in (tmp_path / "child_centres").iterdir())
        == partitions
    )
    superseded = [path.name for path in (tmp_path / "_superseded").iterdir()]
    assert len(superseded) == 3 and all("2024-07-12" in name for name in superseded)


def test_child_actions_ingest_is_lossless_and_idempotent(
    spark, awkward_tables, tmp_path
):
    for _ in range(2):
        ingest.child_actions_ingest(spark, awkward_tables, str(tmp_path))
    actions_df = read_table(spark, awkward_tables, "child_actions")
    accepted_df = spark.read.parquet(f"{tmp_path}/child_actions/accepted.parquet")
    quarantine_df = spark.read.parquet(f"{tmp_path}/child_actions/quarantine.parquet")
    assert_same_rows(
        conform_to_schema(accepted_df, "child_actions").union(
            quarantine_df.drop("status")
        ),
        actions_df,
    )
    assert (tmp_path / "child_actions/accepted.parquet/stnd_ymd=2024-08-12").is_dir()


def test_ingested_child_actions_are_read_with_partition_pruning(
    spark, awkward_tables, tmp_path
):
    ingest.child_actions_ingest(spark, awkward_tables, str(tmp_path))
    lake_location = Location("parquet", f"{tmp_path}/child_actions/accepted.parquet")
    features_df = features.child_reading_features(
        spark, SourceConfig(awkward_tables, {"child_actions": lake_location})
    )
    assert_same_rows(
        features_df,
        run_duckdb_sql(awkward_tables, STATEMENTS["child_reading_features"]),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2024-03-12", get_executed_plan(features_df)
    )


def test_visits_without_a_valid_timestamp_are_quarantined(
    spark, awkward_tables, tmp_path
):
    stored_count = ingest.enriched_visits(spark, awkward_tables, str(tmp_path)).count()
    quarantined_count = spark.read.parquet(
        f"{tmp_path}/visits/quarantine.parquet"
    ).count()
    assert quarantined_count > 0 and stored_count + quarantined_count == len(
        read_rows(awkward_tables, "menu_visits")
    )


def test_lake_copies_serve_as_sources(spark, awkward_tables, tmp_path):
    row_counts = {
        row.table_name: row.n_rows
        for row in ingest.copy_to_lake(spark, awkward_tables, str(tmp_path)).collect()
    }
    for name in ("order_history", "point_balances"):
        assert row_counts[name] == len(read_rows(awkward_tables, name))
        assert_same_rows(
            read_table(spark, f"{tmp_path}/warehouse", name),
            read_table(spark, awkward_tables, name),
        )


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.distinct(),
        lambda df: df.withColumn("prnts_cstmr_id", trim("prnts_cstmr_id")),
        lambda df: df.fillna({"stnd_mt": ""}),
    ],
)
def test_corrupted_copy_fails_reconciliation(spark, awkward_tables, damage):
    balances_df = read_table(spark, awkward_tables, "point_balances")
    with pytest.raises(ReconciliationError, match="point_balances"):
        reconcile(
            {"point_balances": balances_df}, {"point_balances": damage(balances_df)}
        )
