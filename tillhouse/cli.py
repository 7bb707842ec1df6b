"""Run batch jobs, streaming jobs and reports on the sales data lake."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.mining import queries as mining_queries
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    SALE_FIELDS,
    Table,
)
from tillhouse.monitoring import errors
from tillhouse.monitoring import queries as monitoring_queries
from tillhouse.plans import (
    discover,
    generate,
    ingest,
    load,
    merge,
    publish,
    repair,
    workflow,
)
from tillhouse.plans.daily_summary import DailySummary
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.layouts import MonthlyFacts
from tillhouse.plans.replay import replay_quarantine
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.raw import quarantine
from tillhouse.reports import queries as report_queries
from tillhouse.reports.sales import aggregate_sales
from tillhouse.reports.tables import preview, count_rows
from tillhouse.session import build_session
from tillhouse.sources import files
from tillhouse.sources.raw import list_batches, read_numbered_lines
from tillhouse.sources.scratch import materialize, temporary_steps
from tillhouse.sources.silver import Silver
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import alarm, live_tables, uploads
from tillhouse.streaming.ingest import refresh_warehouse, start_ingest, start_refresh

log = logging.getLogger(__name__)

REPORTS = {
    name: query
    for module in (quality_queries, report_queries, monitoring_queries, mining_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Each command's options are derived from its function signature. Options without a default here
# are required.
OPTIONS: dict[str, dict] = {
    "lake": {"help": "root of the lake, which holds raw, silver and gold"},
    "landing": {"help": "folder of raw JSON batches"},
    "silver": {"help": "folder of cleaned sales"},
    "gold": {"help": "folder of the four CSV exports"},
    "logs": {"help": "folder in which job logs arrive as Parquet"},
    "events": {"help": "folder in which object events arrive as Parquet"},
    "dataset": {"help": "folder that holds each table as <name>.parquet"},
    "target": {"help": "folder to keep the result in"},
    "checkpoint": {"help": "shared folder in which the stream keeps its progress"},
    "database": {"help": "the warehouse's database in the session's catalog"},
    "warehouse": {
        "help": "shared folder of the databases; by default <lake>/warehouse, else the session's",
        "default": None,
    },
    "no_width_limits": {
        "help": "let the table hold text of any length from now on",
        "action": "store_true",
        "default": False,
    },
    "quarantine": {"help": "folder that the quarantine command has written"},
    "customers": {"help": "Parquet table with the column customer_id"},
    "table": {"help": "a table of the warehouse", "default": FACT_SALES.name},
    "name": {"help": "the report", "choices": sorted(REPORTS), "metavar": "NAME"},
    "at": {
        "help": "an ISO time in UTC; by default now",
        "type": datetime.fromisoformat,
        "default": None,
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'",
        "default": None,
    },
    "terms": {
        "help": "words that mark an error line",
        "nargs": "+",
        "default": errors.ERROR_TERMS,
    },
    "period": {
        "help": "seconds per window",
        "type": int,
        "default": errors.PERIOD_SECONDS,
    },
    "threshold": {
        "help": "error lines for an alert",
        "type": int,
        "default": errors.ALARM_THRESHOLD,
    },
    "megabytes": {"help": "size of the batch", "type": float, "default": 50},
    "defect_ratio": {
        "help": "share of rows open to defects",
        "type": float,
        "default": generate.DEFAULT_DEFECT_RATIO,
    },
    "seed": {"help": "seed of the random draws", "type": int, "default": 0},
    "by": {
        "help": "columns to group by",
        "nargs": "+",
        "choices": SALE_FIELDS,
        "metavar": "NAME",
    },
    "order_by": {"help": "columns to order by", "nargs": "+", "default": ()},
    "n_rows": {"help": "number of rows", "type": int, "default": 10},
}

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand, using its docstring as the help text."""
    COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


def _open_warehouse(
    spark: SparkSession, database: str, unlimited: Sequence[Table] = ()
) -> Warehouse:
    warehouse = Warehouse(spark, database)
    warehouse.create_tables()
    for table in unlimited:
        warehouse.lift_widths(table)
    return warehouse


@command
def _run(spark, lake, database, at):
    """Run the full workflow, or restart the run with the given timestamp."""
    return workflow.run_workflow(spark, lake, database, at)


@command
def _generate(spark, landing, megabytes, defect_ratio, seed, at):
    """Generate a batch of synthetic sales in the landing zone."""
    n_rows = generate.estimate_rows_for_size(
        spark, int(megabytes * 2**20), generate.STORES
    )
    generated_at = at or datetime.now(UTC)
    return generate.generate_batch(
        spark, landing, n_rows, generate.STORES, generated_at, seed, defect_ratio
    )


@command
def _batches(spark, landing):
    """List the batches in the landing zone, newest first."""
    return list_batches(spark, landing).orderBy("batch_ts", ascending=False)


@command
def _discover(spark, landing, database):
    """Infer the schema of the landing zone files and register them as a table."""
    return discover.discover_schema(spark, landing, database)


@command
def _clean(spark, landing, silver, at):
    """Clean the latest batch and append it to silver."""
    return ingest.ingest_latest_batch(spark, landing, silver, at)


@command
def _publish(spark, silver, gold):
    """Export the latest day of silver data to gold as a star schema."""
    return publish.publish_newest_day(spark, silver, gold)


@command
def _publish_history(spark, silver, gold):
    """Export all silver data to gold as a star schema, using the latest dimension attributes."""
    publish.publish_history(Silver(spark, silver).read_all(), gold)


@command
def _load(spark, gold, database):
    """Validate a gold export and overwrite the four warehouse tables with it."""
    load.replace_tables(spark, gold, database)


@command
def _append_facts(spark, gold, database):
    """Validate a gold export's fact rows and append them to the fact table."""
    load.append_facts(spark, gold, database)


@command
def _backfill(spark, landing, silver):
    """Rebuild silver from all batches in the landing zone."""
    ingest.backfill(spark, landing, silver)


@command
def _repair(spark, silver):
    """Remove duplicate rows appended to silver by reruns."""
    return (
        ", ".join(map(str, repair.deduplicate_reruns(spark, silver)))
        or "nothing to repair"
    )


@command
def _quarantine(spark, landing, target):
    """Quarantine every line rejected during cleaning, with its rejection reason."""
    return (
        quarantine(read_numbered_lines(spark, landing), target)
        .groupBy("reason")
        .count()
    )


@command
def _replay(spark, landing, quarantine, silver):
    """Replay sales quarantined only for number format errors into silver."""
    return (
        replay_quarantine(spark, landing, quarantine, silver)
        .groupBy("object_key")
        .count()
    )


@command
def _erase(spark, customers, silver, database):
    """Erase customers from silver and the warehouse, retaining their sales in anonymised form."""
    erase_customers(spark.read.parquet(files.escape_glob(customers)), silver, database)


@command
def _merge_customers(spark, silver, database, no_width_limits):
    """Upsert customers from silver into the customer dimension."""
    warehouse = _open_warehouse(
        spark, database, unlimited=[DIM_CUSTOMER] if no_width_limits else []
    )
    merged_df = merge.upsert_customers(Silver(spark, silver).read_all(), warehouse)
    return merged_df.groupBy("action").count()


@command
def _merge_facts(spark, silver, database, no_width_limits):
    """Insert silver sales that are not yet in the fact table."""
    warehouse = _open_warehouse(
        spark, database, unlimited=[FACT_SALES] if no_width_limits else []
    )
    merge.insert_new_sales(Silver(spark, silver).read_all(), warehouse)


@command
def _product_history(spark, silver, database):
    """Write the change history of each product's name and category."""
    merge.write_dimension_history(
        Silver(spark, silver).read_all(), DIM_PRODUCT, Warehouse(spark, database)
    )


@command
def _partition_facts(spark, database, target):
    """Write a copy of the fact table partitioned by month of sale."""
    MonthlyFacts(spark, target).store(
        _open_warehouse(spark, database).read(FACT_SALES.name)
    )


@command
def _summarise(spark, silver, target):
    """Refresh the daily sales summary for each store from silver."""
    DailySummary(spark, target).catch_up(Silver(spark, silver))


@command
def _count(spark, database, table):
    """Count a warehouse table's rows."""
    return count_rows(spark, _open_warehouse(spark, database).full_name(table))


@command
def _preview(spark, database, table, order_by, n_rows):
    """Show a warehouse table's first rows."""
    return preview(
        spark, _open_warehouse(spark, database).full_name(table), order_by, n_rows
    )


@command
def _slice(spark, database, by):
    """Aggregate warehouse sales, units and revenue by the given star schema columns."""
    return aggregate_sales(_open_warehouse(spark, database).read_star(), by).orderBy(
        *by
    )


@command
def _report(spark, name, dataset):
    """Run the named audit, report or model on a dataset."""
    return REPORTS[name](spark, dataset)


@command
def _refresh(spark, lake, database, checkpoint, every):
    """Ingest all new batches, then publish and load the latest day."""
    if every:
        return start_refresh(spark, lake, database, checkpoint, every=every)
    return refresh_warehouse(spark, lake, database, checkpoint)


@command
def _stream_ingest(spark, landing, silver, checkpoint, every):
    """Clean each incoming batch and write it to silver exactly once."""
    return start_ingest(spark, landing, silver, checkpoint, every=every)


@command
def _stream_alarm(spark, logs, target, checkpoint, terms, period, threshold, every):
    """Raise an alert for each time window whose error line count reaches the threshold."""
    settings = {
        "terms": terms,
        "period_seconds": period,
        "threshold": threshold,
        "every": every,
    }
    return alarm.start_error_alarm(spark, logs, target, checkpoint, **settings)


@command
def _stream_triggers(spark, events, target, checkpoint, every):
    """Queue one workflow request per upload."""
    return uploads.start_upload_triggers(spark, events, target, checkpoint, every=every)


@command
def _stream_delays(spark, events, logs, target, checkpoint, every):
    """Track the latency from each upload to its warehouse load."""
    return uploads.start_load_delays(
        spark, events, logs, target, checkpoint, every=every
    )


@command
def _stream_store_sales(spark, silver, database, target, checkpoint, every):
    """Maintain a streaming aggregate of sales per store and day."""
    stores_df = materialize(_open_warehouse(spark, database).read(DIM_STORE.name))
    return live_tables.start_store_daily_sales(
        spark, silver, stores_df, target, checkpoint, every=every
    )


@command
def _stream_products(spark, silver, database, checkpoint, every):
    """Maintain a live product dimension with streaming upserts from silver."""
    warehouse = _open_warehouse(spark, database)
    return live_tables.start_dimension_upsert(
        silver,
        DIM_PRODUCT,
        warehouse.read(DIM_PRODUCT.name),
        warehouse,
        checkpoint,
        every=every,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--output", help="write a resulting table here as Parquet")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        param_names = list(inspect.signature(handler).parameters)[1:]
        for option in (
            [*param_names, "warehouse"] if "database" in param_names else param_names
        ):
            flag = "--" + option.replace("_", "-")
            settings = OPTIONS[option]
            subparser.add_argument(flag, required="default" not in settings, **settings)
    return parser


def _handle_result(result: object, output: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(100, truncate=False)
    elif result is not None:
        print(result)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the selected command and return the process exit code."""
    options = vars(build_parser().parse_args(arguments))
    handler = COMMANDS[options.pop("command")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    if warehouse_dir := options.pop("warehouse", None):
        Warehouse(
            spark, options["database"], files.join(warehouse_dir, options["database"])
        )
    try:
        with temporary_steps(spark):
            _handle_result(handler(spark, **options), output)
    except (load.LoadRefused, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
