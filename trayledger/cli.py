"""Submits one job from the command line. Exit status 1 means that some input was rejected."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from trayledger.catalog import QUERIES
from trayledger.plans import corrections, loads, merges
from trayledger.plans.backfill import backfill
from trayledger.plans.billing_run import Step, bill_delivered_files, run_month
from trayledger.plans.ledger import read_ledger
from trayledger.session import get_session
from trayledger.site import Site
from trayledger.sources.dumps import stream_dump_folder
from trayledger.storage.files import Folder
from trayledger.storage.tables import MissingTableError
from trayledger.storage.warehouse import Warehouse
from trayledger.streaming.charges import AccountBalances, MealCharges
from trayledger.streaming.ingest import DumpIngest, SwipeIngest
from trayledger.streaming.monitors import (
    DeviceInactivityMonitor,
    ReaderLoadMonitor,
    UnknownCardAlerts,
)
from trayledger.streaming.movement import CardVisits, QueueWaits

_LOG_STREAMS = {
    "swipes": SwipeIngest,
    "charges": MealCharges,
    "balances": AccountBalances,
    "reader-load": ReaderLoadMonitor,
    "unknown-cards": UnknownCardAlerts,
    "visits": CardVisits,
    "queue-waits": QueueWaits,
    "silences": DeviceInactivityMonitor,
}
_STEPS = {step.name.lower(): step for step in Step}
_ARGUMENTS = {
    "--data": {"required": True, "help": "folder of input tables"},
    "--warehouse": {"required": True, "help": "folder of stored stages and results"},
    "--year": {"required": True, "type": int},
    "--month": {"required": True, "type": int},
    "--output": {"required": True, "help": "folder for the result"},
    "--steps": {
        "nargs": "+",
        "choices": _STEPS,
        "default": _STEPS,
        "help": "default: all",
    },
    "--workbook": {
        "required": True,
        "help": "price workbook, named like prices2024-05.xlsx",
    },
    "--log-exports": {"required": True, "help": "folder of CSV exports of the log"},
    "--member-exports": {
        "required": True,
        "help": "folder of CSV exports of the members",
    },
    "--workbooks": {"help": "folder for new workbooks of the corrected months"},
    "--stop-after": {"type": int, "metavar": "MONTHS"},
    "--every": {"help": "interval such as '1 minute'; default: catch up and stop"},
    "stream": {"choices": _LOG_STREAMS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
}

# A job returns whether all of its input was accepted.
Job = Callable[[Site, argparse.Namespace], bool]


def _parse_steps(options: argparse.Namespace) -> Step:
    return reduce(or_, (_STEPS[name] for name in options.steps))


def _bill_month(site: Site, options: argparse.Namespace) -> bool:
    """Bill one month and write its five workbooks."""
    warehouse = Warehouse(site.spark, options.warehouse)
    run = run_month(
        site,
        warehouse,
        options.year,
        options.month,
        options.output,
        _parse_steps(options),
    )
    return not run.rejected


def _bill_files(site: Site, options: argparse.Namespace) -> bool:
    """Bill one month from a price workbook and CSV exports, or only load or only rebill it."""
    warehouse = Warehouse(site.spark, options.warehouse)
    steps = _parse_steps(options)
    run = bill_delivered_files(
        site,
        warehouse,
        options.year,
        options.month,
        options.output,
        workbook=options.workbook,
        log_folder=options.log_exports,
        member_folder=options.member_exports,
        steps=steps,
    )
    if run.rejected or Step.LOG not in steps:
        return not run.rejected
    rejection_tables = (warehouse.rejected_log_files, warehouse.rejected_member_files)
    return all(table.read().isEmpty() for table in rejection_tables)


def _backfill(site: Site, options: argparse.Namespace) -> bool:
    """Bill all months that are not finished yet and write their workbooks."""
    warehouse = Warehouse(site.spark, options.warehouse)
    backfill(site, warehouse, stop_after=options.stop_after, output_dir=options.output)
    return warehouse.backfill_ledger.read().filter("status = 'rejected'").isEmpty()


def _apply_revisions(site: Site, options: argparse.Namespace) -> bool:
    """Replace the tariffs, charges and reports of the months that have a corrected price sheet."""
    warehouse = Warehouse(site.spark, options.warehouse)
    validation = corrections.charge_sheets(
        site, warehouse, site.tariff_revisions, options.workbooks
    )
    return not validation.rejected


def _rebill_late(site: Site, options: argparse.Namespace) -> bool:
    """Merge log exports, bill the months that they touch again and write the adjustments."""
    warehouse = Warehouse(site.spark, options.warehouse)
    if Folder(site.spark, site.data_dir).holds("swipe_log.parquet"):
        merges.store_missing_months(warehouse, site.swipe_log)
    exports = loads.validate_log_exports(warehouse, options.log_exports)
    late_records = exports.latest()
    adjustments = corrections.rebill_late_records(
        site, warehouse, late_records, options.workbooks
    )
    adjustments.write.parquet(options.output, mode="append")
    return exports.rejected_files.isEmpty()


def _rebill_members(site: Site, options: argparse.Namespace) -> bool:
    """Take a full member export and bill all months again under it."""
    warehouse = Warehouse(site.spark, options.warehouse)
    exports = loads.validate_member_exports(warehouse, options.member_exports)
    corrections.rebill_members(site, warehouse, exports.latest(), options.workbooks)
    return exports.rejected_files.isEmpty()


def _write_ledger(site: Site, options: argparse.Namespace) -> bool:
    """Write the adjustments of all corrections so far to a new Parquet folder."""
    read_ledger(Warehouse(site.spark, options.warehouse)).write.parquet(options.output)
    return True


def _update_members(site: Site, options: argparse.Namespace) -> bool:
    """Bring the stored members in line with a full export."""
    warehouse = Warehouse(site.spark, options.warehouse)
    if not warehouse.members.exists():
        loads.import_members(warehouse, options.member_exports)
        return warehouse.rejected_member_files.read().isEmpty()
    exports = loads.validate_member_exports(warehouse, options.member_exports)
    merges.merge_members(warehouse, exports.latest())
    return exports.rejected_files.isEmpty()


def _stream_log(site: Site, options: argparse.Namespace) -> bool:
    """Keep a live result current from the files added to the log."""
    job = _LOG_STREAMS[options.stream](site, options.output)
    job.start(site.stream("swipe_log"), options.every).awaitTermination()
    return True


def _stream_exports(site: Site, options: argparse.Namespace) -> bool:
    """Keep a typed log table current from the CSV exports added to a folder."""
    export_stream = stream_dump_folder(site.spark, options.log_exports)
    DumpIngest(site, options.output).start(
        export_stream, options.every
    ).awaitTermination()
    return True


def _run_query(site: Site, options: argparse.Namespace) -> bool:
    """Run a query and write its result to a new Parquet folder."""
    QUERIES[options.query](site.spark, site.data_dir).write.parquet(options.output)
    return True


# Each command's job and arguments. A trailing question mark makes a required argument optional.
_MONTH_ARGUMENTS = ["--warehouse", "--year", "--month", "--steps"]
_FILE_ARGUMENTS = ["--workbook?", "--log-exports?", "--member-exports?"]
_COMMANDS: dict[str, tuple[Job, list[str]]] = {
    "bill-month": (_bill_month, [*_MONTH_ARGUMENTS, "--output"]),
    "bill-files": (_bill_files, [*_MONTH_ARGUMENTS, "--output?", *_FILE_ARGUMENTS]),
    "backfill": (_backfill, ["--warehouse", "--output", "--stop-after"]),
    "apply-revisions": (_apply_revisions, ["--warehouse", "--workbooks"]),
    "rebill-late": (
        _rebill_late,
        ["--warehouse", "--log-exports", "--output", "--workbooks"],
    ),
    "rebill-members": (
        _rebill_members,
        ["--warehouse", "--member-exports", "--workbooks"],
    ),
    "ledger": (_write_ledger, ["--warehouse", "--output"]),
    "update-members": (_update_members, ["--warehouse", "--member-exports"]),
    "follow-log": (_stream_log, ["stream", "--output", "--every"]),
    "follow-exports": (_stream_exports, ["--log-exports", "--output", "--every"]),
    "query": (_run_query, ["query", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the job and return the exit status."""
    parser = argparse.ArgumentParser(prog="trayledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_specs) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_spec in ["--data", *arg_specs]:
            arg_name = arg_spec.removesuffix("?")
            overrides = {} if arg_name == arg_spec else {"required": False}
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name] | overrides)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        all_accepted = options.job(Site(get_session(), options.data), options)
    except (ValueError, MissingTableError) as error:
        parser.error(str(error))
    return 0 if all_accepted else 1
