"""Command-line interface. Each subcommand's arguments are derived from its function signature."""

import argparse
import inspect
import logging
import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmix.operators.slicing import Slice
from wattmix.plans import (
    ingestion,
    open_register,
    register_store,
    reporting,
    transformation,
)
from wattmix.plans.fact_store import FactStore
from wattmix.plans.reading_store import ReadingStore
from wattmix.plans.resumable import ResumableIngestion
from wattmix.queries.catalog import QUERIES
from wattmix.session import build_session
from wattmix.sources.downloads import read_register_folder, read_response_folder
from wattmix.sources.storage import exists, table_path, write_table
from wattmix.sources.tables import (
    read_input,
    read_plant_types,
    read_taxonomy,
    read_input_stream,
)
from wattmix.streaming import (
    alerts,
    annual_mart,
    feed_health,
    meter_totals,
    raw_zone,
    silences,
)
from wattmix.streaming.running import catch_up
from wattmix.vocabulary import FIRST_YEAR, LAST_YEAR

_READINGS_TABLE = "generation_readings"
_DEFAULT_YEAR_RANGE = (FIRST_YEAR, LAST_YEAR)

# Job name -> (writer builder, streaming input tables, static input tables).
STREAM_JOBS = {
    "raw-zone": (raw_zone.land_responses, ["feed_extracts"], []),
    "annual-mart": (
        annual_mart.maintain_annual_mart,
        ["generation_raw"],
        ["source_taxonomy"],
    ),
    "daily-generation": (meter_totals.maintain_daily_generation, [_READINGS_TABLE], []),
    "renewable-share": (
        meter_totals.maintain_renewable_share,
        [_READINGS_TABLE],
        ["plant_type_labels", "source_taxonomy"],
    ),
    "load-coverage": (
        meter_totals.maintain_load_coverage,
        [_READINGS_TABLE, "load_readings"],
        [],
    ),
    "feed-health": (feed_health.monitor_feed, [_READINGS_TABLE], []),
    "silences": (silences.alert_on_silence, [_READINGS_TABLE], []),
    "capacity-alerts": (
        alerts.alert_over_capacity,
        [_READINGS_TABLE],
        ["capacity_register"],
    ),
}


def import_downloads(spark: SparkSession, download_dir: str, data_dir: str) -> None:
    """Convert the downloaded files under responses/ and register/ into input tables."""
    readers = {
        "feed_extracts": ("responses", read_response_folder),
        "capacity_files": ("register", read_register_folder),
    }
    for name, (subfolder, reader) in readers.items():
        folder = posixpath.join(download_dir, subfolder)
        if exists(spark, folder):
            write_table(reader(spark, folder), table_path(data_dir, name))


def ingest(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    *,
    years: list[int] | None,
    datasets: list[str],
) -> DataFrame:
    """Overwrite the raw tables from grid operator responses and register files."""
    return ingestion.run_ingestion(
        spark, data_dir, raw_dir, *(years or _DEFAULT_YEAR_RANGE), tuple(datasets)
    )


def ingest_register(spark: SparkSession, data_dir: str, raw_dir: str) -> None:
    """Ingest the register files, taking the columns from their headers."""
    open_register.land_register(read_input(spark, data_dir, "capacity_files"), raw_dir)


def resume(spark: SparkSession, data_dir: str, raw_dir: str) -> None:
    """Incrementally ingest the responses that earlier runs have not processed."""
    ResumableIngestion(spark, raw_dir).run(read_input(spark, data_dir, "feed_extracts"))


def transform(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    *,
    taxonomy: str | None,
    plant_types: str | None,
) -> DataFrame:
    """Publish the fact table, marts and CSV exports from declarations or ingested records."""
    taxonomy_df = read_taxonomy(spark, taxonomy)
    plant_types_df = read_plant_types(spark, plant_types) if plant_types else None
    return transformation.run_transformation(
        spark, raw_dir, processed_dir, taxonomy_df, plant_types_df
    )


def responses_to_marts(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    processed_dir: str,
    *,
    years: list[int] | None,
    taxonomy: str | None,
) -> DataFrame:
    """Run the end-to-end pipeline from generation responses to published marts."""
    read_table = partial(read_input, spark, data_dir)
    taxonomy_df = read_taxonomy(spark, taxonomy)
    return transformation.run_generation_pipeline(
        read_table("feed_extracts"),
        read_table("plant_type_labels"),
        taxonomy_df,
        raw_dir,
        processed_dir,
        *(years or _DEFAULT_YEAR_RANGE),
    )


def reports(spark: SparkSession, processed_dir: str, reports_dir: str) -> None:
    """Write the seven standard reports."""
    reporting.register_published_views(spark, processed_dir)
    reporting.publish_reports(spark, reports_dir)


def sql(spark: SparkSession, processed_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement against the generation and annual_by_source views."""
    reporting.register_published_views(spark, processed_dir)
    return spark.sql(statement)


def dashboard(
    spark: SparkSession,
    processed_dir: str,
    dashboard_dir: str,
    *,
    years: list[int] | None,
    months: list[str] | None,
    sources: list[str] | None,
    taxonomy: str | None,
) -> DataFrame:
    """Write the filter values and chart series for a dashboard view, and show its KPIs."""
    view = Slice(*(years or ()), months=months, sources=sources)
    taxonomy_df = read_taxonomy(spark, taxonomy)
    reporting.refresh_dashboard(spark, processed_dir, dashboard_dir, taxonomy_df, view)
    return reporting.summarize_view(spark, dashboard_dir, taxonomy_df, view)


def backfill(
    spark: SparkSession,
    data_dir: str,
    processed_dir: str,
    *,
    reload: list[int],
    load_no: int,
    taxonomy: str | None,
) -> DataFrame:
    """Reload the selected years of the fact table and refresh the marts."""
    store = FactStore(processed_dir, read_taxonomy(spark, taxonomy))
    store.reload_years(read_input(spark, data_dir, "generation_raw"), reload, load_no)
    return store.refresh_marts(reload)


def revise(
    spark: SparkSession, data_dir: str, processed_dir: str, *, taxonomy: str | None
) -> DataFrame:
    """Merge revisions into the fact table and refresh the marts."""
    store = FactStore(processed_dir, read_taxonomy(spark, taxonomy))
    affected_years = store.merge_revisions(
        read_input(spark, data_dir, "generation_revisions")
    )
    return store.refresh_marts(affected_years)


def register(
    spark: SparkSession, data_dir: str, store_dir: str, *, start: bool
) -> None:
    """Merge the published register files into the stored register and its history."""
    if start:
        register_store.store_register(
            read_input(spark, data_dir, "capacity_register"), store_dir
        )
    files_df = read_input(spark, data_dir, "capacity_files")
    register_store.merge_into_register(files_df, store_dir)
    register_store.merge_into_history(files_df, store_dir)


def compact(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Upsert meter messages into the table of current readings."""
    ReadingStore(spark, store_dir).upsert(read_input(spark, data_dir, _READINGS_TABLE))


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    out_dir: str,
    *,
    every: str | None,
    taxonomy: str | None,
) -> None:
    """Run a streaming job on new files in its input table directories."""

    def read_static_table(name: str) -> DataFrame:
        is_taxonomy = name == "source_taxonomy"
        return (
            read_taxonomy(spark, taxonomy)
            if is_taxonomy
            else read_input(spark, data_dir, name)
        )

    build_writers, streaming_tables, static_tables = STREAM_JOBS[job]
    streams = [read_input_stream(spark, data_dir, name) for name in streaming_tables]
    writers = build_writers(*streams, *map(read_static_table, static_tables), out_dir)
    if every is None:
        catch_up(writers)
        return
    for writer in writers:
        writer.trigger(processingTime=every).start()
    spark.streams.awaitAnyTermination()


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return QUERIES[name](spark, data_dir)


_COMMANDS = (
    import_downloads,
    ingest,
    ingest_register,
    resume,
    transform,
    responses_to_marts,
    reports,
    sql,
    dashboard,
    backfill,
    revise,
    register,
    compact,
    stream,
    query,
)
_ARGUMENTS = {
    "years": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": f"default: {FIRST_YEAR} to {LAST_YEAR} when ingesting, all on the dashboard",
    },
    "datasets": {
        "nargs": "+",
        "choices": ["generation", "load", "capacity"],
        "default": ["generation", "capacity"],
        "help": "default: %(default)s",
    },
    "taxonomy": {"help": "Parquet table of source classes; default: the built-in ones"},
    "plant_types": {
        "help": "Parquet table of plant types' sources; default: the built-in ones"
    },
    "months": {"nargs": "+", "help": "month numbers; default: all"},
    "sources": {"nargs": "+", "help": "source labels; default: all"},
    "reload": {"type": int, "nargs": "+", "required": True, "metavar": "YEAR"},
    "load_no": {
        "type": int,
        "required": True,
        "help": "number to stamp the reloaded facts with",
    },
    "start": {"action": "store_true", "help": "first copy the capacity_register table"},
    "job": {"choices": list(STREAM_JOBS)},
    "every": {
        "help": "keep running at an interval such as '1 hour'; default: catch up and stop"
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattmix", description="Generation mix jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        help_text = command.__doc__
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command, output=None)
        for name, parameter in list(signature.parameters.items())[1:]:
            arg_name = (
                f"--{_to_kebab_case(name)}"
                if parameter.kind is parameter.KEYWORD_ONLY
                else name
            )
            subparser.add_argument(arg_name, **_ARGUMENTS.get(name, {}))
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new folder to write the whole result to"
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result, if any, to ``--output`` or print a preview."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattmix").setLevel(logging.INFO)
    result = command(build_session(), **arguments)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(100, truncate=False)
