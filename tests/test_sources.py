"""Tests for CSV exports, stored and published tables, per-client files and nested registries."""

import csv
import json
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedaudit import SELLOUT, Audit, SourceTables
from feedaudit.columns import FEED_DAY_KEY, POS_QTY, POS_SALES, SOURCE_RUN_ID
from feedaudit.frames import SPLIT_ROWS_SETTING
from feedaudit.plans.sandbox import create_scratch_database
from feedaudit.sources.csv_files import create_csv_reader, write_csv
from feedaudit.sources.exports import EVIDENCE_SCHEMA, REPORT_SCHEMA, ExportStore
from feedaudit.sources.registry import read_nested_registry
from feedaudit.sources.schemas import SCHEMAS
from feedaudit.sources.storage import PublishedTable
from feedaudit.sources.tables import MissingColumnsError
from feedaudit.sources.tenants import build_file_schema, read_tenant_sources
from tests.support import (
    WINDOW,
    make_detail_row,
    with_failing_column,
    make_df,
    jan,
    make_single_client_tables,
    collect_sorted_rows,
    series,
    write_tables,
)

SOURCES_SCHEMA = {"client": "string", "source_host": "string", "source_name": "string"}
JAVA_LITERALS = ["12f", "7D", "0x1p3"]


def test_csv_round_trip_preserves_text_and_numeric_precision(spark, tmp_path):
    # Synthetic edge-case strings that tend to break CSV readers.
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        " ",
        '"',
        '""',
        'a","b',
        "\\",
        '\\"',
        "#x",
        "\0",
        "é,😀",
    ]
    rows = [(text, i + 0.1 + 0.2) for i, text in enumerate(texts)]
    rows += [(None, None), ("null", 1e-300)]
    schema = {"text": "string", "value": "double"}

    write_csv(make_df(spark, schema, [*rows, ("", 1.0)]), str(tmp_path))

    loaded_df = create_csv_reader(spark, schema).load(str(tmp_path))
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        make_df(spark, schema, [*rows, (None, 1.0)])
    )


@pytest.mark.parametrize("content", ["value,text\n1,1\n", "text,value\na,many\n"])
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        create_csv_reader(spark, {"text": "string", "value": "double"}).load(
            str(tmp_path)
        ).collect()


def test_raw_export_includes_client_names_only_when_requested(spark, tmp_path):
    schema = dict.fromkeys(["client", "provider", "daily"], "string")
    df = make_df(
        spark,
        schema | {POS_QTY: "double", POS_SALES: "double"},
        [("A", "B", " x", 1, 2)],
    )
    exports = ExportStore(spark, str(tmp_path))

    exports.write_raw(SELLOUT, df, with_names=True)
    assert collect_sorted_rows(exports.read_raw(SELLOUT, with_names=True)) == [
        ("A", "B", " x", 1, 2)
    ]
    exports.write_raw(SELLOUT, df)
    assert collect_sorted_rows(exports.read_raw(SELLOUT)) == [(" x", 1, 2)]


def test_report_files_are_sorted(spark, tmp_path):
    keys = [
        (client, provider, day)
        for client in (10, 9)
        for provider in (2, 1)
        for day in ("b", "a")
    ]
    exports = ExportStore(spark, str(tmp_path))

    exports.write_report(
        "X", make_df(spark, REPORT_SCHEMA, [(*key, 0, 0, 0, 0) for key in keys])
    )

    files = sorted(Path(exports.report_path("X")).glob("*.csv"))
    rows = [
        line.split(",") for file in files for line in file.read_text().splitlines()[1:]
    ]
    assert [(int(row[0]), int(row[1]), row[2]) for row in rows] == sorted(keys)


def test_evidence_rows_for_each_day_are_contiguous_in_one_file(
    spark, awkward_dir, tmp_path
):
    df = Audit(SourceTables(spark, awkward_dir), WINDOW).rows.repartition(4)
    exports = ExportStore(spark, str(tmp_path))

    exports.write_evidence(df)

    contiguous_groups = []
    for file in Path(exports.evidence_path).glob("report_type=*/*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            keys = (
                (row["client"], row["provider"], row["daily"])
                for row in csv.DictReader(csv_file)
            )
            contiguous_groups += [(file.parent.name, key) for key, _ in groupby(keys)]
    assert (
        len(contiguous_groups)
        == len(set(contiguous_groups))
        == df.select(*FEED_DAY_KEY).distinct().count()
    )


def test_skewed_day_is_split_contiguously_across_adjacent_files(
    spark, configure, tmp_path
):
    configure({SPLIT_ROWS_SETTING: 100})
    days = [15 if i % 2 else 1 + i % 31 for i in range(6000)]
    rows = [
        ("SELLOUT", "A", "B", i, jan(day), "S", "P", 1, 1, 1)
        for i, day in enumerate(days)
    ]
    exports = ExportStore(spark, str(tmp_path))

    exports.write_evidence(make_df(spark, EVIDENCE_SCHEMA, rows))

    files = sorted(Path(exports.evidence_path).glob("report_type=*/*.csv"))
    days_per_file = [
        [row["daily"] for row in csv.DictReader(f.read_text().splitlines())]
        for f in files
    ]
    assert sum("2024-01-15" in file_days for file_days in days_per_file) >= 3
    assert (
        len(list(groupby(day for file_days in days_per_file for day in file_days)))
        == 31
    )


def write_sources(spark, output_dir, quantities):
    rows = [
        make_detail_row(10, quantity, source_name=name) for name, quantity in quantities
    ]
    schema = {**build_file_schema(SELLOUT), "source_name": "string"}
    write_csv(make_df(spark, schema, rows), str(output_dir), ["source_name"])
    return str(output_dir)


def test_each_client_is_read_from_its_own_host_only(spark, tmp_path):
    special_name = "caña/[1]: 5% {*}"
    hosts = {
        "a": write_sources(
            spark, tmp_path / "a", [("007", "1"), ("007", None), (special_name, "99")]
        ),
        "b": write_sources(
            spark, tmp_path / "b", [(special_name, "2.5"), ("unlisted", "99")]
        ),
    }
    sources_df = make_df(
        spark, SOURCES_SCHEMA, [("BOND", "a", "007"), ("ODD", "b", special_name)]
    )
    (tmp_path / "b" / "source_name=unlisted" / "notes.csv").write_text(
        "never,read\n1,2\n"
    )

    result_df = read_tenant_sources(sources_df, hosts, SELLOUT)

    assert dict(result_df.dtypes) == {
        **SCHEMAS["sellout_detail"],
        "source_host": "string",
    }
    assert collect_sorted_rows(result_df, "client", "source_host", "pos_qty") == [
        ("BOND", "a", None),
        ("BOND", "a", 1),
        ("ODD", "b", 2.5),
    ]


@pytest.mark.parametrize(
    ("sources", "error"),
    [
        ([("A", "a", "absent")], "lacks 1 of its sources, such as 'absent'"),
        ([("A", "a", "wordy")], "is not a number: many"),
        *(
            ([("A", "a", literal)], f"is not a number: {literal}")
            for literal in JAVA_LITERALS
        ),
        ([("A", "z", "sound")], "source host 'z'"),
        ([("A", "a", "sound"), ("B", "a", "sound")], "share the source"),
    ],
)
def test_invalid_source_raises_instead_of_returning_empty_result(
    spark, tmp_path, sources, error
):
    quantities = [("sound", "1"), ("wordy", "many"), *zip(JAVA_LITERALS, JAVA_LITERALS)]
    hosts = {"a": write_sources(spark, tmp_path, quantities)}

    with pytest.raises(Exception, match=error):
        read_tenant_sources(
            make_df(spark, SOURCES_SCHEMA, sources), hosts, SELLOUT
        ).collect()


@pytest.mark.parametrize(("chosen", "most_tasks"), [(None, 8), ("20", 20)])
def test_source_listing_parallelism_is_bounded(
    spark, configure, tmp_path, chosen, most_tasks
):
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    configure(
        {"spark.sql.files.minPartitionNum": 1}
        | ({config_key: chosen} if chosen else {})
    )
    names = [f"c{i:02d}" for i in range(60)]
    hosts = {"a": write_sources(spark, tmp_path, [(name, "1") for name in names])}
    sources_df = make_df(
        spark, SOURCES_SCHEMA, [(name, "a", name) for name in names]
    ).coalesce(1)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    clients = collect_sorted_rows(
        read_tenant_sources(sources_df, hosts, SELLOUT), "client"
    )

    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert clients == [(name,) for name in names]
    assert max(stage.numTasks for stage in stages if stage) == most_tasks
    assert spark.conf.get(config_key, None) == chosen


def test_missing_column_fails_only_jobs_that_require_it(spark, tmp_path):
    tables = SourceTables(
        spark,
        write_tables(tmp_path, **make_single_client_tables(sellout_detail=series(1))),
    )
    arrow_table = pq.read_table(tables.path(SELLOUT.table))

    pq.write_table(arrow_table.drop_columns("store"), tables.path(SELLOUT.table))
    assert Audit(tables, WINDOW).daily_totals.count() == 1
    with pytest.raises(Exception, match="`store` cannot be resolved"):
        Audit(tables, WINDOW).rows.select("store")

    pq.write_table(
        arrow_table.drop_columns([SOURCE_RUN_ID, "pos_qty"]), tables.path(SELLOUT.table)
    )
    with pytest.raises(MissingColumnsError, match=f"{SOURCE_RUN_ID}, pos_qty$"):
        Audit(tables, WINDOW).daily_totals.count()


def test_partition_column_is_read_from_directory_name(spark, tmp_path):
    tables = SourceTables(spark, str(tmp_path))
    df = make_df(spark, SELLOUT.table, series(1))

    df.write.parquet(tables.path(SELLOUT.table), partitionBy="client")

    assert collect_sorted_rows(
        tables[SELLOUT.table], *df.columns
    ) == collect_sorted_rows(df)


def test_write_failure_during_publish_preserves_previous_rows(spark):
    table = PublishedTable(spark, f"{create_scratch_database(spark)}.published")
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))

    with pytest.raises(Exception, match="power cut"):
        table.replace(with_failing_column(spark.range(9), "id"))

    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_nested_registry_is_flattened(spark, tmp_path):
    clients = [
        {
            "client": " acme",
            "reports": {"SELLOUT": {"A": 18, "B": None}, "INVENTORY": {"A": 3}},
        },
        {"client": "idle", "reports": {"SELLOUT": {}}},
    ]
    (tmp_path / "registry.json").write_text("\n".join(map(json.dumps, clients)))

    registry_df = read_nested_registry(spark, str(tmp_path / "registry.json"))

    assert registry_df.dtypes == list(SCHEMAS["feed_registry"].items())
    assert collect_sorted_rows(registry_df) == [
        ("ACME", "INVENTORY", "A", 3),
        ("ACME", "SELLOUT", "A", 18),
        ("ACME", "SELLOUT", "B", None),
    ]
