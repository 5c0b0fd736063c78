"""Read per-client file sources as a single table.

A client's source is a directory of CSV files, ``<host directory>/source_name=<lowercased name>``,
following Hive-style partitioning by ``source_name``. The files have the columns
of the report's detail table except ``client``.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, union_all
from feedaudit.functions.measures import cast_number_strict
from feedaudit.settings import ReportSpec
from feedaudit.sources.csv_files import create_csv_reader
from feedaudit.sources.schemas import SCHEMAS, Schema
from feedaudit.sources.storage import no_rows

_LOCATION_COLUMNS = ["source_host", "source_name"]
_FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, source_name string"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_file_schema(report: ReportSpec) -> Schema:
    """Build the schema of a source's files. Measures are strings, as delivered by the sites."""
    columns = {
        name: data_type
        for name, data_type in SCHEMAS[report.table].items()
        if name != "client"
    }
    return columns | dict.fromkeys(report.measures.values(), "string")


def read_tenant_sources(
    sources_df: DataFrame, host_dirs: Mapping[str, str], report: ReportSpec
) -> DataFrame:
    """Read the report's detail table from all client sources, adding each row's ``source_host``.

    ``sources_df`` maps each ``client`` to its ``source_host`` and ``source_name``. Each host's
    directory is scanned once, regardless of client count, and pruned to the listed sources.
    A source without readable files, or a non-numeric measure, fails the job.
    """
    spark = sources_df.sparkSession
    sources_df = prepare_lookup(sources_df.select("client", *_LOCATION_COLUMNS))
    if unmapped := sources_df.filter(
        ~F.col("source_host").isin(list(host_dirs))
    ).first():
        raise ValueError(
            f"No folder is given for the source host {unmapped.source_host!r}"
        )
    if (
        duplicate := sources_df.groupBy(*_LOCATION_COLUMNS)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"Two clients share the source {duplicate[1]!r} on {duplicate[0]!r}"
        )

    scans = []
    for host, host_dir in host_dirs.items():
        host_sources_df = sources_df.filter(F.col("source_host") == host)
        if not host_sources_df.isEmpty():
            reader = create_csv_reader(
                spark, {**build_file_schema(report), "source_name": "string"}
            )
            with _limit_listing_parallelism(spark):
                _require_files(host_sources_df, host_dir)
                scans.append(reader.load(host_dir).join(host_sources_df, "source_name"))

    schema = {**SCHEMAS[report.table], "source_host": "string"}
    if not scans:
        return no_rows(spark, schema)
    measure_casts = {
        name: cast_number_strict(name) for name in report.measures.values()
    }
    return union_all(scans).withColumns(measure_casts).select(*schema)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap file listing parallelism at the shuffle partition count, unless already configured.

    By default Spark starts a task per client directory, which costs far more than the listing.
    """
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(
        _LISTING_TASKS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
    )
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS_SETTING)


def _require_files(sources_df: DataFrame, host_dir: str) -> None:
    files_df = sources_df.sparkSession.read.load(
        host_dir, "binaryFile", _FILE_LISTING_SCHEMA
    )
    missing_df = sources_df.join(
        files_df.select("source_name"), "source_name", "left_anti"
    )
    count, example = missing_df.agg(F.count("*"), F.min("source_name")).first()
    if count:
        raise FileNotFoundError(
            f"{host_dir} lacks {count} of its sources, such as {example!r}"
        )
