"""Find the facilities that are short of supplies while under weather alerts."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stormstock.errors import InvalidInput
from stormstock.jobs import (
    archive,
    national,
    office_reports,
    register,
    snapshot_reports,
)
from stormstock.operators.snapshots import with_file_id
from stormstock.plans import get_named_queries
from stormstock.session import build_session
from stormstock.sources import alert_service, raw_files
from stormstock.sources.store import Store
from stormstock.sources.tables import TABLE_SCHEMAS, Tables
from stormstock.streaming.catalog import JOBS
from stormstock.streaming.snapshots import read_build_log, watch_raw_folders

_OPTIONS = {
    "url": "the address at which the alert service lists its active alerts",
    "user-agent": "the application name and contact address to give to the alert service",
    "offices": "a CSV file with the columns office_id and area",
    "responses": "the folder of the alert service's responses, as Parquet files",
    "snapshots": "a snapshot file, a folder of them, an archive, or a table named *.parquet",
    "facilities": "a facility CSV, a folder with one per office, or a table named *.parquet",
    "register": "the national register: CSV files, or a table named *.parquet",
    "archive": "the folder of the raw archive",
    "tables": "the folder of the curated tables",
    "reports": "the folder of the reports",
    "data": "the folder of the input tables",
    "output": "the folder of the tables that the job keeps",
}


def _find_archive(spark: SparkSession, path: str) -> Store | None:
    store = Store(spark, path)
    return store if archive.DOCUMENTS.name in store.current_folders() else None


def _read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    store = _find_archive(spark, path)
    return (
        with_file_id(archive.documents(store))
        if store
        else raw_files.read_snapshots(spark, path)
    )


def _read_snapshots_for_build(spark: SparkSession, path: str) -> DataFrame:
    """The snapshots at a path. Of an archive, only each office's latest are opened."""
    if store := _find_archive(spark, path):
        return with_file_id(archive.read_latest_documents(store))
    return _read_inputs(spark, snapshot_files=path)[0]


_FILE_READERS = {
    "snapshot_files": _read_snapshots,
    "facility_files": raw_files.read_facility_files,
    "facility_rows": raw_files.read_register,
}


def _read_inputs(spark: SparkSession, **paths: str) -> list[DataFrame]:
    """The inputs by the names of their tables, each from raw files or from Parquet."""

    def read(table: str, path: str) -> DataFrame:
        if table in _FILE_READERS and not path.rstrip("/").endswith(".parquet"):
            return _FILE_READERS[table](spark, path)
        return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)

    return [read(table, path) for table, path in paths.items()]


def _count_by_code(rows: DataFrame, code: str) -> dict[str, int]:
    return dict(rows.groupBy(code).count().orderBy(code).collect())


def _show_or_save(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=False)


def _build_summary(build: office_reports.Build, report_folder: str) -> dict:
    offices = _count_by_code(build.outcomes, "outcome")
    if office_reports.BUILT not in offices:
        raise InvalidInput(f"No office could be built: {json.dumps(offices)}")
    alerts, facilities = (
        build.outcomes.groupBy().sum("alert_rows", "facility_count").first()
    )
    report = office_reports.report_path(report_folder)
    return {
        "offices": offices,
        "alert_rows": alerts,
        "facilities": facilities,
        "report": report,
    }


def _poll(spark: SparkSession, args: Namespace) -> dict:
    """Ask the alert service for each office's area, and add the responses to their folder."""
    service = alert_service.AlertService(args.url, args.user_agent)
    answered = alert_service.poll(
        raw_files.read_offices(spark, args.offices), service.ask
    )
    answered.write.mode("append").parquet(args.responses)
    return {"responses_by_status": _count_by_code(answered, "http_status")}


def _import_snapshots(spark: SparkSession, args: Namespace) -> dict:
    """Take existing snapshot files over into the raw archive."""
    store = Store(spark, args.archive)
    archive.import_snapshots(*_read_inputs(spark, snapshot_files=args.snapshots), store)
    return {"documents": archive.documents(store).count()}


def _ingest(spark: SparkSession, args: Namespace) -> dict:
    """Add the accepted responses to the raw archive."""
    store = archive.ingest(
        *_read_inputs(spark, alert_responses=args.responses), args.archive
    )
    refused = _count_by_code(store.read(archive.REJECTED_RESPONSES), "refusal")
    return {"documents": archive.documents(store).count(), "refused_responses": refused}


def _build(spark: SparkSession, args: Namespace) -> dict:
    """Build each office's tables and ranked report from its latest snapshot."""
    snapshots = _read_snapshots_for_build(spark, args.snapshots)
    (facility_csvs,) = _read_inputs(spark, facility_files=args.facilities)
    build = office_reports.build(snapshots, facility_csvs, args.tables, args.reports)
    return _build_summary(build, args.reports)


def _refresh(spark: SparkSession, args: Namespace) -> dict:
    """Ingest responses, then build every office from the archive."""
    inputs = _read_inputs(
        spark, alert_responses=args.responses, facility_files=args.facilities
    )
    build = office_reports.ingest_and_build(
        *inputs, args.archive, args.tables, args.reports
    )
    return _build_summary(build, args.reports)


def _replay(spark: SparkSession, args: Namespace) -> dict:
    """Reproduce the reports of past snapshots, each at its own time."""
    inputs = _read_inputs(
        spark, snapshot_files=args.snapshots, facility_files=args.facilities
    )
    if args.file_name:
        chosen = [(args.office, name) for name in args.file_name]
        names = spark.createDataFrame(chosen, "office_id bigint, file_name string")
        store = snapshot_reports.replay_named(*inputs, names, args.reports)
    else:
        store = snapshot_reports.replay(*inputs, args.reports, args.file_id)
    return {
        "report_rows": store.read(snapshot_reports.SNAPSHOT_REPORTS).count(),
        "refused_snapshots": _count_by_code(
            store.read(snapshot_reports.REJECTED_SNAPSHOTS), "error_code"
        ),
    }


def _build_national(spark: SparkSession, args: Namespace) -> dict:
    """Build one report from all latest snapshots and the register, setting bad input aside."""
    snapshots = _read_snapshots_for_build(spark, args.snapshots)
    (records,) = _read_inputs(spark, facility_rows=args.register)
    export = national.build_with_quarantine(
        snapshots, records, args.tables, args.reports
    )
    tables = Store(spark, args.tables)
    return {
        "facilities": tables.read(national.FACILITIES).count(),
        "refused_alerts": _count_by_code(
            tables.read(national.REJECTED_ALERTS), "error_code"
        ),
        "refused_records": _count_by_code(
            tables.read(register.REJECTED_RECORDS), "error_code"
        ),
        "report": export.path,
    }


def _sync_register(spark: SparkSession, args: Namespace) -> dict:
    """Merge the register into the stored facility table."""
    store = register.sync(
        *_read_inputs(spark, facility_rows=args.register), args.tables
    )
    return {
        "facilities": _count_by_code(store.read(register.CHANGES), "action"),
        "refused_records": _count_by_code(
            store.read(register.REJECTED_RECORDS), "error_code"
        ),
    }


def _watch(spark: SparkSession, args: Namespace) -> dict:
    """Run a streaming job on the files that land in the folders of the input tables."""
    JOBS[args.job].follow(
        Tables(spark, args.data), args.output, args.interval
    ).awaitTermination()
    return dict(Store(spark, args.output).notes)


def _watch_snapshots(spark: SparkSession, args: Namespace) -> dict:
    """Build a report from each raw snapshot file that appears in the offices' folders."""
    (facility_csvs,) = _read_inputs(spark, facility_files=args.facilities)
    watch_raw_folders(
        args.snapshots, facility_csvs, args.output, args.interval
    ).awaitTermination()
    return {
        "files": _count_by_code(read_build_log(Store(spark, args.output)), "outcome")
    }


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a statement on the view facility_risk over the curated tables of a build."""
    tables = Store(spark, args.tables)
    if tables.folders(office_reports.RUNS):
        office_reports.publish_risk_view(tables, national.RISK_VIEW)
    elif tables.folders(national.ALERTS):
        national.CuratedTables(spark, args.tables).publish_view()
    else:
        raise InvalidInput(f"Nothing has been built in {args.tables}.")
    _show_or_save(spark.sql(args.statement, dict(args.bind)), args.save)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = get_named_queries()[args.name]
    keeps_tables = "output_dir" in inspect.signature(query).parameters
    _show_or_save(
        query(spark, args.data, *([args.output] if keeps_tables else [])), args.save
    )


def _status(spark: SparkSession, args: Namespace) -> dict:
    """Show an output folder's current files, its notes, and the folders no longer in use."""
    store = Store(spark, args.folder)
    return {
        "tables": store.current_folders(),
        "notes": store.notes,
        "unused": store.unused_folders(),
    }


def _queries() -> dict:
    """List the named queries."""
    return {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_named_queries().items()
    }


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} isn't of the form name=value")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="stormstock", description=__doc__)
    parser.add_argument("--conf", help="a Spark setting", **assignments)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *options: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(f"--{option}", required=True, help=_OPTIONS[option])
        return command

    add(_poll, "url", "user-agent", "offices", "responses")
    add(_import_snapshots, "snapshots", "archive")
    add(_ingest, "responses", "archive")
    add(_build, "snapshots", "facilities", "tables", "reports")
    add(_refresh, "responses", "facilities", "archive", "tables", "reports")
    replay = add(_replay, "snapshots", "facilities", "reports")
    replay.add_argument(
        "--office", type=int, default=0, help="the office of the named files"
    )
    chosen = replay.add_mutually_exclusive_group()
    chosen.add_argument(
        "--file-name", action="append", help="replay only snapshots of this name"
    )
    chosen.add_argument(
        "--file-id", type=int, help="replay only this snapshot of a table"
    )
    add(_build_national, "snapshots", "register", "tables", "reports")
    add(_sync_register, "register", "tables")
    watch = add(_watch, "data", "output")
    watch.add_argument("job", choices=JOBS)
    for command in (watch, add(_watch_snapshots, "snapshots", "facilities", "output")):
        command.add_argument(
            "--interval", help="keep looking this often, as in '1 minute'"
        )
    sql = add(_sql, "tables")
    sql.add_argument("statement")
    sql.add_argument(
        "--bind", help="the text for a :name in the statement", **assignments
    )
    query = add(_query, "data")
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument(
        "--output", help="the folder for the tables that the query keeps, if any"
    )
    for command in (sql, query):
        command.add_argument(
            "--save", help="a new folder for the whole result as Parquet"
        )
    add(_queries)
    add(_status).add_argument("folder")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its summary as JSON. Refused input gives the exit status 1."""
    args = _build_parser().parse_args(arguments)
    try:
        if args.run is _queries:
            summary = _queries()
        else:
            summary = args.run(build_session(settings=dict(args.conf)), args)
    except (InvalidInput, AnalysisException) as refusal:
        print(f"stormstock: {refusal}", file=sys.stderr)
        return 1
    if summary is not None:
        print(json.dumps(summary, indent=2))
    return 0
