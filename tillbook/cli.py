"""Run the shop's jobs and queries. Arguments can also be read from a file, one per line, given as @FILE."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import queries
from tillbook.operators import reports
from tillbook.operators.lines import Period, filter_period
from tillbook.operators.stock import DEFAULT_OPENING_STOCK, low_stock
from tillbook.plans import backfill, chain, maintenance, preparation
from tillbook.plans.summaries import plan_refills, refresh_dashboard, refresh_sales_cube
from tillbook.schemas import STOCK_REVISIONS
from tillbook.session import build_session, materialized_briefly
from tillbook.sources import csv_files, files
from tillbook.sources.backup import Backup
from tillbook.sources.change_log import ChangeLog
from tillbook.sources.database import DatabaseTables
from tillbook.sources.parquet_tables import AppendTable
from tillbook.sources.serving import CatalogTables, ServingTables, open_existing
from tillbook.sources.tables import CSV_FORMATS, import_csv
from tillbook.sources.topics import ArchivedTopic, FolderTopic, KafkaTopic, Topic
from tillbook.streaming import (
    extracts,
    handover,
    ingest,
    monitors,
    receipts,
    stock,
    summaries,
)
from tillbook.streaming.runner import DEFAULT_INTERVAL, STARTS, Streams

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Reports that depend only on the sales table.
REPORTS = {
    report.__name__: report
    for report in (
        reports.total_sales,
        reports.daily_sales,
        reports.monthly_sales,
        reports.yearly_sales,
        reports.product_revenue_ranking,
        reports.product_units_ranking,
        reports.top_products_by_month,
        reports.product_sales_growth,
        reports.revenue_concentration,
        reports.order_value_by_month,
        reports.daily_sales_trend,
        reports.return_rates,
    )
}

# Streaming jobs that require only the message stream and an output table directory.
SALES_STREAM_JOBS = {
    "daily_sales": summaries.keep_daily_sales,
    "top_products": summaries.keep_top_products,
    "sliding_demand": summaries.keep_sliding_demand,
    "best_sellers": summaries.keep_best_sellers,
}
FEED_STREAM_JOBS = {
    "feed_health": summaries.keep_feed_health,
    "dead_letters": ingest.keep_dead_letters,
    "receipts": receipts.keep_receipts,
}
ORDERED_STREAM_JOBS = {
    "feed_outages": monitors.record_outages,
    "first_sendings": monitors.drop_resends,
}
STREAM_JOBS = SALES_STREAM_JOBS | FEED_STREAM_JOBS | ORDERED_STREAM_JOBS


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the submodules of :mod:`tillbook.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_KEY_VALUE_KWARGS = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_INT_LIST_KWARGS = {"type": int, "nargs": "+", "metavar": "N"}

# Shared option groups. Each has the same meaning in every command that uses it.
_OPTION_GROUPS = {
    "extracts": {
        "--extracts": {"required": True, "help": "folder of order extracts (CSV)"}
    },
    "layouts": {
        "--mixed-layouts": {
            "action": "store_true",
            "help": "align each file's columns by name",
        }
    },
    "breaks": {
        "--multi-line": {
            "action": "store_true",
            "help": "let quoted cells of the extracts hold line breaks",
        }
    },
    "strict": {
        "--strict": {"action": "store_true", "help": "fail if any line is rejected"}
    },
    "sales": {"--sales-file": {"required": True, "help": "prepared sales (CSV)"}},
    "stock": {"--stock-file": {"required": True, "help": "stock list (CSV)"}},
    "revisions": {
        "--revisions": {"required": True, "help": "folder of stock revisions (Parquet)"}
    },
    "quarantine": {
        "--quarantine": {
            "required": True,
            "help": "folder for the rows that are set aside",
        }
    },
    "table": {
        "--table": {"required": True, "help": "folder of the table that the job keeps"}
    },
    "workspace": {
        "--workspace": {
            "required": True,
            "help": "folder for everything between the stages",
        }
    },
    "quantity": {
        "--quantity": {
            "type": int,
            "default": DEFAULT_OPENING_STOCK,
            "help": "default: %(default)s",
        },
        "--cover-best-seller": {
            "action": "store_true",
            "help": "derive the quantity from the sales instead",
        },
    },
    "append": {
        "--append-as": {
            "metavar": "NAME",
            "help": "add a load of this name instead of replacing all",
        }
    },
    "debug": {
        "--debug": {
            "action": "store_true",
            "help": "print the sales lines of each batch",
        }
    },
    "shown": {
        "--debug-rows": {
            "type": int,
            "metavar": "N",
            "help": "lines to show per batch; default: all",
        }
    },
    "kept": {
        "--table": {"help": "keep the lines in this folder instead of printing them"}
    },
    "split": {
        "--split-lines": {
            "dest": "multi_line",
            "action": "store_false",
            "help": "read a huge sales file in parallel; its cells must hold no line breaks",
        }
    },
    "delay": {
        "--delay": {
            "type": float,
            "default": 0,
            "metavar": "SECONDS",
            "help": "how far a partition may lag",
        }
    },
    "topic": {
        "--topic": {
            "required": True,
            "help": "kafka://SERVERS/NAME, archive:FOLDER or a folder of JSON lines",
        },
        "--topic-option": {**_KEY_VALUE_KWARGS, "help": "passed to the connector"},
    },
    "backup": {
        "--backup": {
            "help": "folder of the event backup, unless a connector stores it"
        },
        "--backup-format": {"default": "parquet", "help": "default: %(default)s"},
        "--backup-option": {**_KEY_VALUE_KWARGS, "help": "passed to the connector"},
    },
    "serving": {
        "--serving": {
            "required": True,
            "help": "JDBC URL, or folder for Parquet tables",
        },
        "--database": {
            "default": CatalogTables.database,
            "help": "catalog name of the Parquet tables",
        },
        "--jdbc-option": {
            **_KEY_VALUE_KWARGS,
            "help": "such as user and password; keep these in an @FILE",
        },
    },
    "stream": {
        "--checkpoints": {
            "required": True,
            "help": "folder from which the job resumes",
        },
        "--interval": {
            "default": DEFAULT_INTERVAL,
            "help": "time between batches; default: %(default)s",
        },
        "--drain": {
            "action": "store_true",
            "help": "process what has arrived, then stop",
        },
    },
    "start": {
        "--start": {
            "choices": STARTS,
            "default": "latest",
            "help": "where a first run begins",
        }
    },
    "period": {
        "--years": _INT_LIST_KWARGS,
        "--months": _INT_LIST_KWARGS,
        "--days": _INT_LIST_KWARGS,
    },
    "report": {"report": {"choices": REPORTS}},
    "watch": {"watch": {"choices": STREAM_JOBS}},
    "query": {
        "query": {
            "choices": discover_queries(),
            "metavar": "QUERY",
            "help": "see the list command",
        }
    },
    "import": {
        "name": {"choices": CSV_FORMATS},
        "csv": {"help": "the CSV file or folder"},
    },
    "data": {
        "--data": {"required": True, "help": "folder of the shop's Parquet tables"}
    },
    "output": {
        "--output": {"help": "new folder for the whole result (Parquet)"},
        "--rows": {
            "type": int,
            "default": 50,
            "help": "rows to show if there is no output; default: %(default)s",
        },
    },
}

# Path options. The paths must not overlap, since a job overwrites some while reading others.
_PATH_ARGS = "extracts sales_file stock_file revisions quarantine table topic backup serving checkpoints".split()

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *option_groups: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, option_groups
        return handler

    return register


def _build_topic(args: argparse.Namespace) -> Topic:
    options = dict(args.topic_option)
    if args.topic.startswith("kafka://"):
        servers, _, name = args.topic.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name, options)
    if args.topic.startswith("archive:"):
        return ArchivedTopic(args.topic.removeprefix("archive:"), options)
    return FolderTopic(args.topic, options)


def _build_backup(args: argparse.Namespace) -> Backup:
    return Backup(args.backup, args.backup_format, dict(args.backup_option))


def _read_messages(
    streams: Streams, args: argparse.Namespace, with_offsets: bool = False
) -> DataFrame:
    topic = _build_topic(args)
    if with_offsets and isinstance(topic, FolderTopic):
        raise ValueError(
            "This job needs offsets and broker times, which only Kafka or an archive of it has."
        )
    return streams.subscribe(topic, args.start)


def _build_serving_tables(
    spark: SparkSession, args: argparse.Namespace
) -> ServingTables:
    if args.serving.startswith("jdbc:"):
        return DatabaseTables(spark, args.serving, dict(args.jdbc_option))
    return CatalogTables(spark, args.serving, args.database)


def _get_file_paths(args: argparse.Namespace) -> list[str]:
    paths = filter(None, [getattr(args, option, None) for option in _PATH_ARGS])
    return [
        path.removeprefix("archive:")
        for path in paths
        if not path.startswith(("kafka://", "jdbc:"))
    ]


def _get_trigger_interval(args: argparse.Namespace) -> str | None:
    return None if args.drain else args.interval


def _print_obsolete_paths(paths: Sequence[str]) -> None:
    for path in paths:
        print(f"No longer needed: {path}")


def _build_period(args: argparse.Namespace) -> Period:
    return Period(args.years, args.months, args.days)


@_register_command(
    "prepare-sales", "extracts", "sales", "quarantine", "strict", "layouts", "breaks"
)
def _prepare_sales(spark, args):
    """Clean order extracts, cast their columns and write the prepared sales file."""
    options = args.strict, args.mixed_layouts, args.multi_line
    preparation.prepare_sales(
        spark, args.extracts, args.sales_file, args.quarantine, *options
    )


@_register_command("seed-stock", "sales", "stock", "quantity", "split")
def _seed_stock(spark, args):
    """Write an opening stock file for the products that have been sold."""
    quantity = None if args.cover_best_seller else args.quantity
    preparation.seed_stock(
        csv_files.read_sales(spark, args.sales_file, args.multi_line),
        args.stock_file,
        quantity,
    )


@_register_command("publish-events", "sales", "topic", "split")
def _publish_events(spark, args):
    """Publish every prepared sales line as a JSON message."""
    preparation.publish_events(
        spark, args.sales_file, _build_topic(args), args.multi_line
    )


@_register_command("create-tables", "serving")
def _create_tables(spark, args):
    """Create the serving tables if they do not exist."""
    _build_serving_tables(spark, args).create()


@_register_command(
    "backfill", "sales", "stock", "serving", "quarantine", "append", "split"
)
def _backfill(spark, args):
    """Backfill the serving tables from prepared sales and the stock file."""
    targets = _build_serving_tables(spark, args), args.quarantine
    backfill.batch_backfill(
        spark,
        args.sales_file,
        args.stock_file,
        *targets,
        args.append_as,
        args.multi_line,
    )


@_register_command(
    "ingest",
    "topic",
    "stock",
    "backup",
    "serving",
    "quarantine",
    "stream",
    "start",
    "debug",
    "shown",
)
def _ingest(spark, args):
    """Ingest the checkout stream into the backup and the serving tables."""
    targets = (
        _build_backup(args),
        _build_serving_tables(spark, args),
        args.quarantine,
        args.checkpoints,
    )
    options = args.start, _get_trigger_interval(args), args.debug, args.debug_rows
    ingest.run_live_ingest(
        spark, _build_topic(args), args.stock_file, *targets, *options
    )


@_register_command(
    "go-live",
    "topic",
    "sales",
    "stock",
    "backup",
    "serving",
    "quarantine",
    "stream",
    "start",
    "split",
)
def _go_live(spark, args):
    """Backfill the serving tables, then update them from the stream, skipping replayed orders."""
    targets = _build_backup(args), _build_serving_tables(spark, args), args.quarantine
    with Streams(spark, args.checkpoints, _get_trigger_interval(args)) as streams:
        inputs = _read_messages(streams, args), args.sales_file, args.stock_file
        handover.backfill_and_stream_to_serving(
            streams, *inputs, *targets, args.multi_line
        )


@_register_command("show-sales", "topic", "kept", "shown", "stream", "start")
def _show_sales(spark, args):
    """Show each micro-batch of sales lines without truncating columns."""
    with Streams(spark, args.checkpoints, _get_trigger_interval(args)) as streams:
        ingest.show_sales(
            streams, _read_messages(streams, args), args.debug_rows, args.table
        )


@_register_command(
    "extracts-to-dashboard", "extracts", "workspace", "serving", "breaks", "output"
)
def _extracts_to_dashboard(spark, args):
    """Run the full pipeline from raw extracts to per-product revenue and stock status."""
    return chain.extracts_to_dashboard(
        spark,
        args.extracts,
        args.workspace,
        _build_serving_tables(spark, args),
        args.multi_line,
    )


@_register_command("dashboard", "serving", "period", "output")
def _dashboard(spark, args):
    """Compute all dashboard chart data for a period."""
    return refresh_dashboard(_build_serving_tables(spark, args), _build_period(args))


@_register_command("report", "report", "serving", "period", "output")
def _report(spark, args):
    """Run one revenue report on the sales table for a period."""
    return REPORTS[args.report](
        filter_period(
            open_existing(_build_serving_tables(spark, args)).sales(),
            _build_period(args),
        )
    )


@_register_command("low-stock", "serving", "output")
def _low_stock(spark, args):
    """List the products in the stocks table that are nearly or fully sold out."""
    return low_stock(open_existing(_build_serving_tables(spark, args)).stocks())


@_register_command("refill-plan", "serving", "output")
def _refill_plan(spark, args):
    """Show each month's best sellers and whether they need restocking."""
    return plan_refills(_build_serving_tables(spark, args))


@_register_command("refresh-cube", "serving", "table")
def _refresh_cube(spark, args):
    """Refresh the sales cube of revenue, units and orders by period and product."""
    sales_df = (
        open_existing(_build_serving_tables(spark, args))
        .sales()
        .select("sale_id", "product", "date", "quantity_sold", "sales")
    )
    # A stream may be appending rows concurrently, and every aggregation pass must read the same snapshot.
    with materialized_briefly(sales_df) as snapshot_df:
        refresh_sales_cube(snapshot_df, args.table)


@_register_command("rebuild", "backup", "stock", "serving", "quarantine")
def _rebuild(spark, args):
    """Restore the serving tables from the event backup."""
    stock_df = csv_files.read_stock(spark, args.stock_file)
    backfill.rebuild_from_backup(
        _build_backup(args),
        stock_df,
        _build_serving_tables(spark, args),
        args.quarantine,
    )


@_register_command("compact-backup", "backup", "table", "output")
def _compact_backup(spark, args):
    """Compact the event backup into a few large files per month."""
    months_df = maintenance.compact_backup(spark, _build_backup(args), args.table)
    _print_obsolete_paths(_build_backup(args).retired_files(spark))
    return months_df


@_register_command("compact-sales", "serving", "output")
def _compact_sales(spark, args):
    """Compact the small loads of a Parquet sales table into monthly partitions."""
    serving = open_existing(_build_serving_tables(spark, args))
    if not isinstance(serving, CatalogTables):
        raise ValueError("Only Parquet tables need compacting.")
    months_df = maintenance.compact_sales_table(serving)
    _print_obsolete_paths(serving.retired_sales())
    return months_df


@_register_command("compact-table", "table")
def _compact_table(spark, args):
    """Compact the batches of an append-only streaming table, such as alerts, dead letters or quarantined rows."""
    table = AppendTable.open(spark, args.table)
    table.fold()
    _print_obsolete_paths(table.retired())


@_register_command(
    "merge-extracts", "extracts", "sales", "table", "quarantine", "layouts", "breaks"
)
def _merge_extracts(spark, args):
    """Merge new extracts into the history table, initializing it from the sales file on the first run."""
    history_table = maintenance.open_history(
        csv_files.read_sales(spark, args.sales_file), args.table
    )
    raw_df = csv_files.read_extracts(
        spark, args.extracts, args.mixed_layouts, args.multi_line
    )
    maintenance.merge_new_extracts(raw_df, history_table, args.quarantine)


@_register_command("revise-stock", "revisions", "stock", "table", "quarantine")
def _revise_stock(spark, args):
    """Apply refills and recounts to the stored stock list, initializing it from the stock file on the first run."""
    stock_list = maintenance.open_stock_list(
        csv_files.read_stock(spark, args.stock_file), args.table
    )
    revisions_df = spark.read.schema(STOCK_REVISIONS).parquet(args.revisions)
    maintenance.apply_stock_revisions(revisions_df, stock_list, args.quarantine)


@_register_command("watch", "watch", "topic", "table", "stream", "start", "delay")
def _watch(spark, args):
    """Run an aggregation or monitoring job on the checkout stream and write its results to a table."""
    with Streams(spark, args.checkpoints, _get_trigger_interval(args)) as streams:
        messages_df = _read_messages(
            streams, args, with_offsets=args.watch not in SALES_STREAM_JOBS
        )
        options = (
            {"delay_seconds": args.delay} if args.watch in ORDERED_STREAM_JOBS else {}
        )
        STREAM_JOBS[args.watch](streams, messages_df, args.table, **options)


@_register_command(
    "watch-low-stock", "topic", "stock", "table", "stream", "start", "delay"
)
def _watch_low_stock(spark, args):
    """Raise one alert per product when live sales reach 90 percent of its stock."""
    stock_df = csv_files.read_stock(spark, args.stock_file)
    with Streams(spark, args.checkpoints, _get_trigger_interval(args)) as streams:
        messages_df = _read_messages(streams, args, with_offsets=True)
        monitors.raise_low_stock_alerts(
            streams, messages_df, stock_df, args.table, delay_seconds=args.delay
        )


@_register_command(
    "watch-revised-stock", "topic", "revisions", "stock", "table", "stream", "start"
)
def _watch_revised_stock(spark, args):
    """Update remaining stock from the sales and stock revision streams."""
    stock_df = csv_files.read_stock(spark, args.stock_file)
    revisions_df = spark.readStream.schema(STOCK_REVISIONS).parquet(args.revisions)
    with Streams(spark, args.checkpoints, _get_trigger_interval(args)) as streams:
        messages_df = _read_messages(streams, args)
        stock.keep_revised_stock(
            streams, messages_df, revisions_df, stock_df, args.table
        )


@_register_command(
    "continue-stocks", "topic", "sales", "stock", "table", "serving", "stream", "start"
)
def _continue_stocks(spark, args):
    """Update the stocks table from the prepared sales history combined with live sales."""
    history_df = csv_files.read_sales(spark, args.sales_file)
    stock_df = csv_files.read_stock(spark, args.stock_file)
    with Streams(spark, args.checkpoints, _get_trigger_interval(args)) as streams:
        messages_df = _read_messages(streams, args)
        stock.continue_from_history(
            streams,
            messages_df,
            history_df,
            stock_df,
            args.table,
            _build_serving_tables(spark, args),
        )


@_register_command("watch-extracts", "extracts", "table", "quarantine", "stream")
def _watch_extracts(spark, args):
    """Clean branch extracts as they arrive, deduplicating lines against earlier files."""
    with Streams(spark, args.checkpoints, _get_trigger_interval(args)) as streams:
        landing_df = csv_files.stream_extract_files(spark, args.extracts)
        extracts.prepare_landing_files(streams, landing_df, args.table, args.quarantine)


@_register_command("show-table", "table", "output")
def _show_table(spark, args):
    """Show or export the current rows of a job's table, such as a stock list, a streaming summary or alerts."""
    table_class = ChangeLog if ChangeLog.exists(spark, args.table) else AppendTable
    return table_class.open(spark, args.table).read()


@_register_command("import-table", "import", "data")
def _import_table(spark, args):
    """Import extracts, prepared sales or a stock file as a table for the ready-made queries."""
    import_csv(spark, args.data, args.name, args.csv)


@_register_command("query", "query", "data", "output")
def _query(spark, args):
    """Run a ready-made query on a folder of Parquet tables."""
    return discover_queries()[args.query](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillbook", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for group in option_groups:
            for flag, kwargs in _OPTION_GROUPS[group].items():
                subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session(f"tillbook {args.command}")
    files.require_disjoint_paths(spark, *_get_file_paths(args))
    result_df = args.run(spark, args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        # The sort key is in the leading columns, except for rankings, where it is the last column.
        is_ranking = result_df.columns[-1] == "position"
        result_df.orderBy("position" if is_ranking else result_df.columns).show(
            args.rows, truncate=False
        )
