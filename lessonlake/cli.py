"""The command line: one sub-command per job. It exits with 1 if the job fails, so a scheduler can tell."""

from __future__ import annotations

import importlib
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lessonlake.errors import SPARK_FAILURES, JobError, format_error
from lessonlake.plans.build import BuildOptions, discover_seeds
from lessonlake.plans.incremental import merge_delivery
from lessonlake.plans.lessons import LESSONS, Lesson, build_project, refresh
from lessonlake.progress import reports, scoring
from lessonlake.quality.audit import audit_schema
from lessonlake.quality.checks import Check, run_checks
from lessonlake.sandbox.adhoc import run_sql
from lessonlake.sandbox.rebuilds import (
    build_seed_steps,
    compile_all_models,
    run_compiled,
)
from lessonlake.session import build_session, create_literal_df
from lessonlake.sources.csv_files import read_csv
from lessonlake.sources.seeds import load_folders, load_seed
from lessonlake.sources.tables import TABLE_COLUMNS, read_table, read_tables
from lessonlake.sources.warehouse import Schema, Warehouse
from lessonlake.store import accounts, sessions
from lessonlake.store.calls import RECORD_KINDS, MODEL_TEXT, SESSION, USER
from lessonlake.store.layouts import PROGRESS
from lessonlake.store.writes import STORE_SCHEMA, Store, read_initial_tables
from lessonlake.streaming import records, totals
from lessonlake.streaming.feeds import read_file_stream

_LESSONS = {lesson.name: lesson for lesson in LESSONS}
_QUERY_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "store",
    "progress",
    "sandbox",
    "sales",
    "streaming",
)

# Each stream: the log it reads, and the function that starts it.
_STREAMS = {
    "storage-calls": ("storage_calls", records.follow_calls),
    "model-edits": ("storage_calls", partial(records.follow_calls, kind=MODEL_TEXT)),
    "sessions": ("storage_calls", partial(records.follow_calls, kind=SESSION)),
    "registrations": ("signups", records.follow_signups),
    "stored-progress": ("learner_activity", totals.keep_stored_progress),
    "progress": ("learner_activity", totals.keep_progress),
    "hourly-activity": ("learner_activity", totals.keep_hourly_activity),
    "fact-sales": ("cafe_orders", totals.keep_fact_sales),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the packages' `queries` modules, by name."""
    modules = [
        importlib.import_module(f"lessonlake.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_schema(spark: SparkSession, args: Namespace) -> Schema:
    warehouse = Warehouse(spark, args.warehouse)
    return (
        warehouse.schema(args.schema)
        if args.tenant is None
        else warehouse.tenant(args.tenant)
    )


def _build_options(schema: Schema, args: Namespace) -> BuildOptions:
    audit = (
        Warehouse(schema.spark, args.warehouse).schema(f"{schema.name}_audit").create()
    )
    return BuildOptions(args.strict, audit, args.run_id, args.full_refresh)


def _checks(text: str) -> Sequence[Check]:
    return _LESSONS[text].checks if text in _LESSONS else [Check(*text.split("."))]


def _read_log(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_COLUMNS[table]).parquet(path)


def _show_or_write(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Load the lessons' CSVs and build all their models."""
    schema = _resolve_schema(spark, args)
    lessons = [_LESSONS[name] for name in args.lesson or _LESSONS]
    _show_or_write(
        build_project(
            schema, args.csv_root, lessons, _build_options(schema, args)
        ).report(),
        args,
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild chosen models of a lesson, or of a folder of .sql files."""
    schema = _resolve_schema(spark, args)
    lesson = _LESSONS.get(args.lesson) or Lesson.from_folder(spark, args.lesson)
    result = refresh(
        schema,
        lesson,
        args.select,
        args.with_children,
        args.csv,
        _build_options(schema, args),
    )
    _show_or_write(result.report(), args)
    result.raise_on_failure()


def _merge_delivery(spark: SparkSession, args: Namespace) -> None:
    """Add one CSV delivery of shop orders to the stored sales summary, unless it is in there already."""
    orders = read_csv(spark, args.csv, TABLE_COLUMNS["raw_orders"])
    _show_or_write(
        merge_delivery(_resolve_schema(spark, args).create(), args.delivery_id, orders),
        args,
    )


def _compile_edits(spark: SparkSession, args: Namespace) -> None:
    """Compile every learner's edited lessons for their own schema."""
    tables = read_tables(
        spark, args.data_dir, "user_accounts", "model_edits", "lesson_models", "lessons"
    )
    _show_or_write(compile_all_models(Warehouse(spark, args.warehouse), *tables), args)


def _rebuild_learner(spark: SparkSession, args: Namespace) -> None:
    """Run one learner's compiled lesson in their schema."""
    seeds = discover_seeds(spark, args.folder)
    seeds = seeds or build_seed_steps(
        *read_tables(spark, args.folder, "lessons", "lesson_csv_rows"), args.lesson_id
    )
    result = run_compiled(
        Warehouse(spark, args.warehouse), args.username, args.lesson_id, seeds
    )
    _show_or_write(result.report(), args)
    result.raise_on_failure()


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Load every CSV of some folders into a table of its own."""
    _show_or_write(
        load_folders(_resolve_schema(spark, args).create(), args.csv_root, args.folder),
        args,
    )


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load one CSV into a typed table."""
    _show_or_write(
        load_seed(
            _resolve_schema(spark, args).create(),
            args.csv,
            args.columns,
            table=args.table,
        ),
        args,
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run lessons' declared checks, or checks of your own."""
    verdicts = run_checks(
        _resolve_schema(spark, args),
        [check for named in args.checks for check in named],
    )
    _show_or_write(verdicts, args)
    if not verdicts.filter("status != 'pass'").isEmpty():
        raise JobError("Not all checks passed")


def _audit(spark: SparkSession, args: Namespace) -> None:
    """List a schema's relations with their sizes."""
    _show_or_write(audit_schema(_resolve_schema(spark, args)), args)


def _unused_files(spark: SparkSession, args: Namespace) -> None:
    """List what earlier runs have left in a schema's folder and no relation needs. Nothing is removed."""
    _show_or_write(
        create_literal_df(
            spark,
            zip(_resolve_schema(spark, args).unused_paths(), strict=True),
            "path string",
        ),
        args,
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement in a schema."""
    _show_or_write(run_sql(_resolve_schema(spark, args), args.statement), args)


def _load_store(spark: SparkSession, args: Namespace) -> None:
    """Create the four keyed tables from their exports, unless they exist."""
    store = Store(_resolve_schema(spark, args)).load(
        read_initial_tables(spark, args.data_dir, *RECORD_KINDS)
    )
    _show_or_write(audit_schema(store.schema), args)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Apply a log of storage calls to the keyed tables."""
    _show_or_write(
        Store(_resolve_schema(spark, args)).replay(
            _read_log(spark, "storage_calls", args.log)
        ),
        args,
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Apply a log of storage calls, and answer its gets and listings."""
    _show_or_write(
        Store(_resolve_schema(spark, args)).serve(
            _read_log(spark, "storage_calls", args.log)
        ),
        args,
    )


def _run_read_op(spark: SparkSession, args: Namespace, op: str) -> None:
    calls = [(seq, None, op, key, None) for seq, key in enumerate(args.keys, start=1)]
    calls = create_literal_df(spark, calls, TABLE_COLUMNS["storage_calls"])
    answers = (
        Store(_resolve_schema(spark, args))
        .answer(calls)
        .join(calls.select("seq", "store_key"), "seq")
    )
    _show_or_write(
        answers.sort("seq").select("store_key", "rows_found", "value_text"), args
    )


def _get(spark: SparkSession, args: Namespace) -> None:
    """Look up keys, such as user:ann, in the stored tables."""
    _run_read_op(spark, args, "get")


def _list(spark: SparkSession, args: Namespace) -> None:
    """List the stored lessons under prefixes, such as progress:ann:."""
    _run_read_op(spark, args, "list")


def _sessions(spark: SparkSession, args: Namespace) -> None:
    """Resolve the stored sessions to their accounts, schemas and saved models."""
    store = Store(_resolve_schema(spark, args))
    tables = [store.table(kind).read() for kind in (SESSION, USER, MODEL_TEXT)]
    _show_or_write(sessions.restore_workspaces(*tables, args.as_of), args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show every stored account's figures in every catalogued lesson."""
    schema = _resolve_schema(spark, args)
    lessons = read_table(spark, args.data_dir, "lessons")
    _show_or_write(
        reports.dashboard(
            Store(schema).table(USER).read(), lessons, schema.read(args.progress)
        ),
        args,
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Make accounts from a log of sign-up forms."""
    stored = accounts.register_signups(
        _resolve_schema(spark, args).create(), _read_log(spark, "signups", args.log)
    )
    _show_or_write(stored.drop("password_hash"), args)


def _roll_up(spark: SparkSession, args: Namespace) -> None:
    """Replace a table by the progress that an activity log adds up to."""
    activity = _read_log(spark, "learner_activity", args.log)
    _show_or_write(
        scoring.rebuild_progress_table(
            activity, _resolve_schema(spark, args), args.table
        ),
        args,
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Score new actions on top of the stored progress."""
    _show_or_write(
        scoring.update_progress_incrementally(
            _resolve_schema(spark, args).create(),
            _read_log(spark, "learner_activity", args.log),
        ),
        args,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the log files that arrive in a folder."""
    table, start = _STREAMS[args.name]
    feed = read_file_stream(spark, args.folder, table, args.files_per_batch)
    start(
        _resolve_schema(spark, args).create(), feed, every=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _show_or_write(named_queries()[args.name](spark, args.data_dir), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lessonlake")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, schema: str | None = "main", builds: bool = False
    ) -> Callable[..., object]:
        name = job.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        sub.set_defaults(job=job)
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--show",
            type=int,
            default=20,
            help="without --output, how many rows to print",
        )
        if job is not _query:
            sub.add_argument(
                "--warehouse", required=True, help="the folder that holds the schemas"
            )
        if schema:
            target = sub.add_mutually_exclusive_group()
            target.add_argument(
                "--schema",
                default=schema,
                help="the schema to work in (default: %(default)s)",
            )
            target.add_argument("--tenant", help="work in this tenant's schema")
        if builds:
            sub.add_argument(
                "--strict",
                action="store_true",
                help="fail a model on an unreadable date",
            )
            sub.add_argument(
                "--run-id",
                help="name the run, so that starting it again keeps what it had finished",
            )
            sub.add_argument(
                "--full-refresh",
                action="store_true",
                help="build every relation from scratch",
            )
        return sub.add_argument

    argument = command(_build, builds=True)
    argument("csv_root", help="a folder with one folder of CSVs per lesson")
    argument(
        "--lesson", action="append", choices=_LESSONS, help="build only this lesson"
    )

    argument = command(_refresh, builds=True)
    argument("lesson", help=f"one of {', '.join(_LESSONS)}, or a folder of .sql files")
    argument(
        "--select",
        nargs="+",
        metavar="MODEL",
        help="the models to rebuild (default: all)",
    )
    argument(
        "--with-children",
        action="store_true",
        help="also rebuild everything downstream",
    )
    argument("--csv", help="first reload the CSVs of this folder")

    argument = command(_merge_delivery)
    argument("delivery_id")
    argument("csv")

    command(_compile_edits, schema=None)("data_dir")
    argument = command(_rebuild_learner, schema=None)
    argument("username")
    argument("lesson_id")
    argument(
        "folder",
        help="a folder of the lesson's CSVs, or of the input tables with their catalogue",
    )

    argument = command(_load_csv)
    argument("csv", help="a file of any size, or a folder of pieces")
    argument(
        "--columns",
        help="the columns with their types, such as 'id bigint, name string' (default: inferred)",
    )
    argument(
        "--table", help="the table to replace (default: the one named after the file)"
    )

    argument = command(_seed)
    argument("csv_root")
    argument("folder", nargs="+", help="the sub-folders to load")

    command(_check)(
        "checks",
        nargs="+",
        type=_checks,
        help="a lesson, MODEL.COLUMN.not_null or MODEL.COLUMN.unique",
    )
    command(_audit)
    command(_unused_files)
    command(_sql)("statement")
    command(_load_store, STORE_SCHEMA)("data_dir")
    for job in (_replay, _serve, _register, _catch_up):
        command(job, STORE_SCHEMA)("log", help="a Parquet file or folder")
    for job in (_get, _list):
        command(job, STORE_SCHEMA)("keys", nargs="+")

    argument = command(_sessions, STORE_SCHEMA)
    argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="when to test expiry (default: now)",
    )

    argument = command(_dashboard, STORE_SCHEMA)
    argument("data_dir", help="the folder that holds the lesson catalogue")
    argument(
        "--progress",
        default=PROGRESS.name,
        help=f"the table to show, such as {totals.LIVE_PROGRESS.name}",
    )

    argument = command(_roll_up, STORE_SCHEMA)
    argument("log", help="a Parquet file or folder")
    argument("table")

    argument = command(_stream, STORE_SCHEMA)
    argument("name", choices=_STREAMS)
    argument("folder")
    argument(
        "--every",
        help="keep running, with a batch this often, such as '1 minute' (default: catch up and end)",
    )
    argument("--files-per-batch", type=int)

    queries = named_queries()
    summaries = [
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    ]
    argument = command(_query, schema=None)
    argument("name", choices=queries, metavar="name", help="\n".join(summaries))
    argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lessonlake").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except (JobError, *SPARK_FAILURES) as error:
        print(f"error: {format_error(error)}", file=sys.stderr)
        return 1
    return 0
