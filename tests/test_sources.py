"""Tests for source reading and validation, export discovery and file sinks. All test data is synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from kinseg import domain, features
from kinseg.operators.local import create_local_df
from kinseg.operators.sampling import seeded_sample
from kinseg.sources import Location, SourceConfig, SourceError, read_table
from kinseg.sources.exports import find_exports, read_csv_export
from kinseg.sources.files import Folder
from kinseg.sources.schemas import SCHEMAS, conform_to_schema
from kinseg.sources.sinks import DatedOutput, Publisher, write_csv
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, to_sorted_rows, write_table

CHILD_HEADER = ",".join(SCHEMAS["child_training"].names)
NAMES_OUTPUT = DatedOutput("names", "names/stnd_ymd={day}", "name string, n int")
MONDAY = date(2024, 8, 12)
TUESDAY = date(2024, 8, 13)


def write_text(path: Path, content: str = "a,b\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="cannot read order_history"):
        read_table(spark, str(tmp_path), "order_history")
    with pytest.raises(SourceError, match="no location is configured for menus"):
        read_table(spark, SourceConfig(), "menus")


def test_unreachable_jdbc_source_raises_source_error(spark):
    warehouse = Location("jdbc", "shop.menus", options={"url": "jdbc:made-up:nowhere"})
    with pytest.raises(
        SourceError, match="cannot read menus from jdbc source shop.menus"
    ):
        read_table(spark, SourceConfig(tables={"menus": warehouse}), "menus")


def test_large_jdbc_table_requires_partition_options(spark):
    warehouse = Location(
        "jdbc",
        "shop.orders",
        options={"url": "jdbc:made-up:nowhere", "numpartitions": "9"},
    )
    with pytest.raises(
        SourceError, match="options partitionColumn, lowerBound, upperBound$"
    ):
        read_table(
            spark, SourceConfig(tables={"order_history": warehouse}), "order_history"
        )


def test_rejects_unknown_source_kinds_and_tables():
    with pytest.raises(SourceError, match="unknown source kind"):
        Location("spreadsheet", "x")
    with pytest.raises(SourceError, match="unknown source tables: orders"):
        SourceConfig(tables={"orders": Location("parquet", "x")})


def test_reports_all_schema_mismatches(spark):
    with pytest.raises(
        SourceError,
        match="remain_point is double, not bigint; column stnd_mt is missing",
    ):
        conform_to_schema(
            create_local_df(spark, [], "prnts_cstmr_id string, remain_point double"),
            "point_balances",
        )


def test_missing_source_column_can_be_mapped_to_null(spark):
    location = Location(
        "sql",
        "SELECT 'm' AS menu_code, 'Home' AS menu_name",
        columns={"menu_contents": "NULL"},
    )
    menus = read_table(spark, SourceConfig(tables={"menus": location}), "menus")
    assert_same_rows(
        menus, create_local_df(spark, [("m", "Home", None)], SCHEMAS["menus"])
    )


def test_catalog_source_casts_numeric_ids_and_maps_column_names(spark, tmp_path):
    raw_df = create_local_df(
        spark,
        [(7, 100, 202408, "x")],
        "buyer long, REMAIN_POINT int, stnd_mt int, note string",
    )
    raw_df.createOrReplaceTempView("loyalty")
    location = {
        "kind": "catalog",
        "address": "loyalty",
        "columns": {"prnts_cstmr_id": "buyer"},
    }
    write_text(
        tmp_path / "sources.json", json.dumps({"tables": {"point_balances": location}})
    )
    balances = read_table(
        spark, SourceConfig.from_json(str(tmp_path / "sources.json")), "point_balances"
    )
    assert_same_rows(
        balances,
        create_local_df(spark, [("7", 100, "202408")], SCHEMAS["point_balances"]),
    )


def test_sql_source_can_union_two_link_tables(spark):
    create_local_df(
        spark, [("m1", "child")], "login string, owner string"
    ).createOrReplaceTempView("reader_logins")
    create_local_df(
        spark, [("u1", "parent")], "login string, owner string"
    ).createOrReplaceTempView("app_logins")
    query = "SELECT login AS member_code, owner AS customer_number FROM reader_logins UNION ALL TABLE app_logins"
    links = read_table(
        spark,
        SourceConfig(tables={"member_links": Location("sql", query)}),
        "member_links",
    )
    assert to_sorted_rows(links) == [("m1", "child"), ("u1", "parent")]


def test_app_and_reader_logins_with_same_code_do_not_collide(spark, tmp_path):
    action = {
        "member_code": "7",
        "rms_action": "RMS_EB_RA",
        "media_fm": "PDF",
        "stnd_ymd": "2024-08-01",
    }
    write_table(tmp_path, "child_actions", [action])
    write_table(
        tmp_path,
        "menu_visits",
        [{"user_seq": "7", "menu_code": "m", "reg_date": "2024-08-01 10:00:00"}],
    )
    write_table(tmp_path, "menus", [{"menu_code": "m", "menu_name": "shop"}])
    write_table(
        tmp_path, "customer_versions", [{"cstmr_id": "payer", "lgal_brthy": "19800101"}]
    )
    for name in ("book_catalog", "materials"):
        write_table(tmp_path, name, [])
    roles = {
        "app_links": ("7", "parent"),
        "reader_links": ("7", "child"),
        "memberships": (
            "parent",
            domain.MEMBER_CHANNEL,
            domain.LIVE_MEMBER_STATUSES[0],
        ),
        "child_contracts": (
            "payer",
            "child",
            domain.QUALIFYING_CONTRACT_STATUSES[0],
            domain.QUALIFYING_BUSINESS_UNIT,
        ),
    }
    for role, row in roles.items():
        write_table(tmp_path, role, [dict(zip(SCHEMAS[role].names, row, strict=True))])
    source = SourceConfig(
        str(tmp_path),
        {role: Location("parquet", f"{tmp_path}/{role}.parquet") for role in roles},
    )
    jobs = (
        features.child_reading_features,
        features.app_activity_features,
        features.parent_age,
    )
    assert [[row[0] for row in job(spark, source).collect()] for job in jobs] == [
        ["child"],
        ["parent"],
        ["payer"],
    ]


def test_find_exports_matches_exact_names_in_large_listing(spark, tmp_path):
    for i in range(1100):
        write_text(tmp_path / "other" / f"a_{i}.csv")
    for path in (
        "x/y/z/a_*.csv",
        "x/old_a_*.csv",
        "x/a_*.csv.bak",
        "b c.csv/part-0",
        "b c.csv/part-1",
    ):
        write_text(tmp_path / path)
    export_paths = find_exports(spark, str(tmp_path), ["a_*.csv", "b c.csv"])
    assert export_paths == {
        "a_*.csv": f"file:{tmp_path}/x/y/z/a_*.csv",
        "b c.csv": f"file:{tmp_path}/b c.csv",
    }


def test_find_exports_rejects_duplicate_or_missing_exports(spark, tmp_path):
    write_text(tmp_path / "one" / "a.csv")
    write_text(tmp_path / "two" / "a.csv" / "part-0")
    with pytest.raises(SourceError, match="a.csv is found twice"):
        find_exports(spark, str(tmp_path), ["a.csv"])
    with pytest.raises(SourceError, match="no export named b.csv"):
        find_exports(spark, str(tmp_path), ["b.csv"])


def test_export_columns_are_resolved_by_header_with_string_ids(spark, tmp_path):
    features = SCHEMAS["child_training"].names[2:-1]
    lines = [
        f"cluster,note,{','.join(features)},chldn_cstmr_id",
        f'3.0,"a,b",{"1," * 10}007 ',
        f",,inf,NaN,{',' * 8}",
    ]
    write_text(tmp_path / "a.csv", "\N{ZERO WIDTH NO-BREAK SPACE}" + "\r\n".join(lines))
    export_df = read_csv_export(
        spark, str(tmp_path / "a.csv"), SCHEMAS["child_training"]
    )
    assert to_sorted_rows(export_df.drop("row_id")) == [
        (None,) * 12,
        ("007 ", *[1.0] * 10, 3),
    ]


def test_export_sample_without_row_ids_is_independent_of_order_and_partitioning(
    spark, configure, tmp_path
):
    lines = [f"c{n % 150}{',1' * 11}" for n in range(500)]
    samples = []
    for name, ordered_lines, max_partition_bytes in (
        ("a.csv", lines, "1m"),
        ("b.csv", sorted(lines), "2k"),
    ):
        configure({"spark.sql.files.maxPartitionBytes": max_partition_bytes})
        write_text(
            tmp_path / name,
            "\n".join([CHILD_HEADER.removeprefix("row_id,"), *ordered_lines]),
        )
        export_df = read_csv_export(
            spark, str(tmp_path / name), SCHEMAS["child_training"]
        )
        samples.append(to_sorted_rows(seeded_sample(export_df, 50, 42, ["row_id"])))
    assert (
        samples[0] == samples[1]
        and export_df.select("row_id").distinct().count() == 500
    )


def test_rejects_fractional_cluster_label(spark, tmp_path):
    write_text(tmp_path / "a.csv", f"{CHILD_HEADER}\n1,x{',1' * 10},3.7\n")
    with pytest.raises(Exception, match="cluster must be a whole number, not 3.7"):
        read_csv_export(
            spark, str(tmp_path / "a.csv"), SCHEMAS["child_training"]
        ).collect()


@pytest.mark.parametrize(
    ("customer", "is_split"), [('"a,""b"', True), ('"a\nb"', False)]
)
def test_large_export_is_split_unless_it_has_multiline_fields(
    spark, configure, tmp_path, customer, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    write_text(
        tmp_path / "a.csv",
        "\n".join([CHILD_HEADER, *[f"{n},{customer}{',1' * 11}" for n in range(500)]]),
    )
    export_df = read_csv_export(
        spark, str(tmp_path / "a.csv"), SCHEMAS["child_training"]
    )
    assert [row[0] for row in to_sorted_rows(export_df)] == list(range(500))
    assert (export_df.rdd.getNumPartitions() > 1) == is_split


@pytest.mark.parametrize(
    "customer",
    ["a\rb", "a\r", "\r\n", "\t", " ", "#1", '"', "a\\", "\N{LINE SEPARATOR}", "nan"],
)
def test_csv_round_trip_preserves_ids(spark, tmp_path, customer):
    labelled_df = create_local_df(
        spark,
        [(1, customer, *[0.1] * 10, 2), (2, *[None] * 12)],
        SCHEMAS["child_training"],
    )
    write_csv(labelled_df, f"{tmp_path}/a.csv")
    assert_same_rows(
        read_csv_export(spark, f"{tmp_path}/a.csv", SCHEMAS["child_training"]),
        labelled_df,
    )


def test_rejects_header_with_missing_column(spark, tmp_path):
    write_text(tmp_path / "a.csv", CHILD_HEADER.replace(",lang", "") + "\n")
    with pytest.raises(SourceError, match="lacks lang"):
        read_csv_export(spark, str(tmp_path / "a.csv"), SCHEMAS["child_training"])


@pytest.mark.parametrize(
    "second_piece",
    [
        f"{CHILD_HEADER}\n2,x,many{',1' * 10}\n",
        CHILD_HEADER.replace("age,ct_click", "ct_click,age"),
    ],
)
def test_rejects_part_file_with_malformed_record_or_mismatched_header(
    spark, tmp_path, second_piece
):
    write_text(tmp_path / "a.csv" / "part-0", f"{CHILD_HEADER}\n1,x{',1' * 11}\n")
    write_text(tmp_path / "a.csv" / "part-1", second_piece)
    with pytest.raises(Py4JJavaError):
        read_csv_export(
            spark, str(tmp_path / "a.csv"), SCHEMAS["child_training"]
        ).collect()


def test_publish_round_trip_preserves_strings(spark, tmp_path):
    names = [None, *EDGE_CASE_STRINGS, "a\r\nb", "\r", "\t", '""', "#x", "\\N"]
    df = create_local_df(
        spark, [(name, i) for i, name in enumerate(names)], NAMES_OUTPUT.schema
    )
    publisher = Publisher(spark, str(tmp_path))
    publisher.publish(NAMES_OUTPUT, MONDAY, df)
    assert_same_rows(publisher.read(NAMES_OUTPUT, MONDAY), df)


def test_publish_overwrites_only_target_partition_and_archives_previous_version(
    spark, tmp_path
):
    publisher = Publisher(spark, str(tmp_path))
    for day, rows in ((MONDAY, [("old", 1)]), (TUESDAY, [("other", 2)]), (MONDAY, [])):
        publisher.publish(
            NAMES_OUTPUT, day, create_local_df(spark, rows, NAMES_OUTPUT.schema)
        )
    assert publisher.read(NAMES_OUTPUT, MONDAY).isEmpty()
    assert to_sorted_rows(spark.read.csv(str(tmp_path / "names"), header=True)) == [
        ("other", "2", TUESDAY)
    ]
    assert any(
        "old,1" in part_file.read_text()
        for part_file in (tmp_path / "_superseded").rglob("*.csv")
    )


def test_failed_write_preserves_published_rows(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path))
    publisher.publish(
        NAMES_OUTPUT, MONDAY, create_local_df(spark, [("kept", 1)], NAMES_OUTPUT.schema)
    )
    failing_df = spark.range(100).selectExpr(
        "'new' AS name", "int(if(id < 99, id, raise_error('disk full'))) AS n"
    )
    with pytest.raises(Exception, match="disk full"):
        publisher.publish(NAMES_OUTPUT, MONDAY, failing_df)
    assert to_sorted_rows(publisher.read(NAMES_OUTPUT, MONDAY)) == [("kept", 1)]


def test_partition_is_readable_after_crash_between_renames(
    spark, tmp_path, monkeypatch
):
    def move_and_crash(folder, source, target, original_move=Folder.move):
        original_move(folder, source, target)
        if target.startswith("_superseded"):
            raise InterruptedError

    publisher = Publisher(spark, str(tmp_path))
    publisher.publish(
        NAMES_OUTPUT, MONDAY, create_local_df(spark, [("old", 1)], NAMES_OUTPUT.schema)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_and_crash)
        publisher.publish(
            NAMES_OUTPUT,
            MONDAY,
            create_local_df(spark, [("new", 2)], NAMES_OUTPUT.schema),
        )
    assert to_sorted_rows(
        Publisher(spark, str(tmp_path)).read(NAMES_OUTPUT, MONDAY)
    ) == [("new", 2)]
    publisher.publish(
        NAMES_OUTPUT,
        MONDAY,
        create_local_df(spark, [("newest", 3)], NAMES_OUTPUT.schema),
    )
    assert to_sorted_rows(spark.read.csv(str(tmp_path / "names"), header=True)) == [
        ("newest", "3", MONDAY)
    ]
