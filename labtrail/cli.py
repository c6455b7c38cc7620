"""Command-line interface. Run with ``python -m labtrail COMMAND ...`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from labtrail import catalog, schemas, workspace
from labtrail.codes import LAB_TIMEZONE
from labtrail.outputs import check_apart, write_parquet
from labtrail.plans import end_to_end, translation
from labtrail.plans.erasure import erase_cases
from labtrail.plans.incremental import IncrementalLog
from labtrail.plans.loads import CaseProgress, DeduplicatedAuditTrail
from labtrail.rules import accessioning, sectioning
from labtrail.session import build_session
from labtrail.sinks import exports
from labtrail.sinks.log import get_case_history, head, read_log
from labtrail.sinks.lookups import look_up_cases
from labtrail.sinks.objects import export_objects
from labtrail.sinks.release import write_release
from labtrail.sinks.sample import write_sample
from labtrail.sources import feed
from labtrail.sources.convert import convert_files
from labtrail.sources.tables import read_access, read_validated, read_events
from labtrail.streaming import monitoring
from labtrail.streaming import translation as live
from labtrail.streaming.inputs import read_stream

STREAM_JOBS = {
    "direct-events": live.DirectEvents,
    "processing-events": live.ProcessingEvents,
    "accessioning-starts": live.AccessioningStarts,
    "sectioning-sessions": live.SectioningSessions,
    "hourly-load": monitoring.HourlyStationLoad,
    "overdue-cases": monitoring.OverdueCases,
    "ihc-runs": monitoring.IhcRuns,
}

ARGUMENTS = {
    "events": {"help": "the audit trail"},
    "access": {"help": "the record of case openings"},
    "log": {"help": "a stored event log"},
    "output": {"help": "the output folder"},
    "paths": {"nargs": "+", "metavar": "SOURCE TARGET"},
    "label": {"help": "the load's name; a name that was applied before is skipped"},
    "case": {"type": int, "help": "a requisition id"},
    "cases": {"type": int, "nargs": "+", "help": "requisition ids"},
    "case_list": {"help": "a text file with one requisition id per line"},
    "secret_file": {
        "type": Path,
        "help": "a local file that holds the secret on which the aliases depend",
    },
    "format": {"choices": ["csv", "xes"]},
    "job": {"choices": list(STREAM_JOBS)},
    "name": {"help": "a query, as shown by the list command"},
    "data": {"help": "the folder that holds the tables"},
    "--zone": {
        "default": LAB_TIMEZONE,
        "help": "the zone of the source's wall clocks (default: %(default)s)",
    },
    "--case-tokens": {
        "action": "store_true",
        "help": "write the log in its earlier form",
    },
    "-k": {
        "type": int,
        "default": 5,
        "help": "how many cases must share a route (default: %(default)s)",
    },
    "--fraction": {"type": float, "default": 0.1},
    "--seed": {"type": int, "default": 0},
    "--access": {
        "help": "the folder in which case openings arrive, for accessioning-starts"
    },
    "--every": {"help": 'keep running with this interval, like "1 minute"'},
    "--files-per-batch": {"type": int, "default": 1000},
    "--log": {"help": "a stored event log to read instead of translating the tables"},
    "--output": {
        "help": "store the whole result here instead of showing its first rows"
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to show (default: %(default)s)",
    },
}

Command = Callable[[SparkSession, argparse.Namespace], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("convert", "paths")
def _convert(spark, args):
    """Convert the source system's Parquet exports into clustered datasets."""
    if len(args.paths) % 2:
        raise SystemExit("convert takes a target for each source")
    convert_files(spark, zip(args.paths[::2], args.paths[1::2], strict=True))


@command("translate", "events", "access", "output", "--zone", "--case-tokens", "--rows")
def _translate(spark, args):
    """Translate both sources into a stored event log, and show its first rows."""
    translation.run_translation(
        spark,
        args.events,
        args.access,
        args.output,
        zone=args.zone,
        case_tokens=args.case_tokens,
    )
    head(read_log(spark, args.output), args.rows).show(args.rows, truncate=False)


@command("publish", "events", "access", "output", "--zone")
def _publish(spark, args):
    """Translate both sources into a Parquet event log, globally sorted by time."""
    translation.publish_timeline(
        spark, args.events, args.access, args.output, args.zone
    )


@command("run", "events", "access", "output", "--zone")
def _run(spark, args):
    """Convert and translate the source system's exports, resuming an interrupted run."""
    log_path = end_to_end.run_end_to_end(
        spark, args.events, args.access, args.output, args.zone
    )
    end_to_end.summarise_log(read_log(spark, log_path)).orderBy(
        "event_name", "event_type"
    ).show(50, truncate=False)


@command("accessioning", "events", "access", "--zone", "--output", "--rows")
def _accessioning(spark, args):
    """Translate only accessioning events, and show the row counts after each step."""
    _write_or_show(
        translation.run_accessioning(spark, args.events, args.access, args.zone), args
    )
    events = read_events(spark, args.events, args.zone)
    access = read_access(spark, args.access, args.zone)
    accessioning.count_rows_per_step(events, access).show()


@command("apply-load", "label", "events", "access", "output", "--zone")
def _apply_load(spark, args):
    """Merge one extract of both sources into a stored event log."""
    events = read_events(spark, args.events, args.zone)
    access = read_access(spark, args.access, args.zone)
    IncrementalLog(spark, args.output).apply(args.label, events, access)


@command("merge-trail", "label", "events", "output")
def _merge_trail(spark, args):
    """Merge one extract into a stored, deduplicated audit trail."""
    DeduplicatedAuditTrail(spark, args.output).apply(
        args.label, read_validated(spark, args.events, schemas.TABLES["lab_events"])
    )


@command("merge-progress", "label", "events", "output", "--zone")
def _merge_progress(spark, args):
    """Merge one extract into the table that tracks each case's latest status."""
    CaseProgress(spark, args.output).apply(
        args.label, read_events(spark, args.events, args.zone)
    )


@command("ingest-feed", "feed", "output", "--zone")
def _ingest_feed(spark, args):
    """Validate a satellite laboratory's text feed, and write the valid and quarantined rows."""
    feed.ingest(spark, args.feed, args.output, args.zone)


@command("trace", "log", "case", "--output", "--rows")
def _trace(spark, args):
    """Show the history of one case."""
    _write_or_show(get_case_history(read_log(spark, args.log), args.case), args)


@command("lookup", "log", "cases", "--output", "--rows")
def _lookup(spark, args):
    """Show the histories of several cases and the latency of each lookup."""
    histories, report = look_up_cases(spark, args.log, args.cases)
    _write_or_show(histories, args)
    print(*report, sep="\n")


@command("erase", "events", "access", "log", "case_list", "--zone")
def _erase(spark, args):
    """Delete cases from the stored sources and log, and list the older versions that must then be purged."""
    print(
        erase_cases(
            spark,
            args.events,
            args.access,
            args.log,
            spark.read.text(args.case_list),
            args.zone,
        )
    )


@command("release", "log", "secret_file", "output", "-k")
def _release(spark, args):
    """Write a log for external researchers, assigning new pseudonyms and suppressing dates and rare variants."""
    check_apart(spark, args.output, [args.log])
    print(
        write_release(
            read_log(spark, args.log),
            args.output,
            args.secret_file.read_bytes().strip(),
            args.k,
        )
    )


@command("export", "format", "log", "activity_codes", "output")
def _export(spark, args):
    """Export a stored log for process-mining tools."""
    export = exports.export_csv if args.format == "csv" else exports.export_xes
    codes = read_validated(spark, args.activity_codes, schemas.TABLES["activity_codes"])
    export(read_log(spark, args.log), codes, args.output)


@command("export-objects", "log", "specimen_tokens", "activity_codes", "output")
def _export_objects(spark, args):
    """Export a stored log in object-centric form, with cases, containers, blocks and slides as objects."""
    tokens = read_validated(
        spark, args.specimen_tokens, schemas.TABLES["specimen_tokens"]
    )
    codes = read_validated(spark, args.activity_codes, schemas.TABLES["activity_codes"])
    print(export_objects(read_log(spark, args.log), tokens, codes, args.output))


@command("sample", "log", "requisitions", "output", "--fraction", "--seed")
def _sample(spark, args):
    """Write a stratified sample of whole cases from a stored log."""
    requisitions = read_validated(
        spark, args.requisitions, schemas.TABLES["requisitions"]
    )
    write_sample(
        read_log(spark, args.log), requisitions, args.output, args.fraction, args.seed
    )


@command(
    "stream",
    "job",
    "events",
    "output",
    "--access",
    "--every",
    "--files-per-batch",
    "--zone",
    "--rows",
)
def _stream(spark, args):
    """Run a streaming job over extracts arriving in a directory, which must already contain at least one."""
    sources = {"lab_events": args.events}
    job_args = []
    if args.job == "accessioning-starts":
        if not args.access:
            raise SystemExit("accessioning-starts needs --access")
        sources["case_access"] = args.access
    if args.job == "sectioning-sessions":
        job_args.append(
            sectioning.compute_technician_pace(
                read_events(spark, args.events, args.zone)
            )
        )
    streams = []
    for name, source_dir in sources.items():
        column_types = dict(
            read_validated(spark, source_dir, schemas.TABLES[name]).dtypes
        )
        streams.append(
            read_stream(
                spark, source_dir, column_types, args.files_per_batch, args.zone
            )
        )
    job = STREAM_JOBS[args.job](spark, args.output, *job_args)
    job.start(*streams, every=args.every).awaitTermination()
    job.read().show(args.rows, truncate=False)


@command("query", "name", "data", "--log", "--output", "--rows")
def _query(spark, args):
    """Run a built-in query over a directory of tables."""
    if args.name not in catalog.queries():
        raise SystemExit(f"there is no query {args.name}; see the list command")
    query = catalog.queries()[args.name]
    if args.log and "log_path" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} does not read an event log")
    _write_or_show(
        (
            query(spark, args.data, log_path=args.log)
            if args.log
            else query(spark, args.data)
        ),
        args,
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        print(write_parquet(df, args.output))
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="labtrail", description="Event logs from a laboratory's audit trail."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS.get(argument, {}))
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("labtrail").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with workspace.cleaning_up(spark):
            COMMANDS[args.command][0](spark, args)
    except schemas.SchemaError as error:
        raise SystemExit(f"unusable input: {error}") from error
