"""End-to-end pipeline from landing files to warehouse tables: discover, clean, publish and load."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import as_utc
from tillhouse.model import DIMENSIONS, FACT_SALES
from tillhouse.operators.joins import union_all
from tillhouse.operators.measures import control_totals, count_rows_per_stage
from tillhouse.plans.discover import update_schema
from tillhouse.plans.ingest import ingest_batch
from tillhouse.plans.load import replace_tables
from tillhouse.plans.publish import publish_newest_day
from tillhouse.sources import files
from tillhouse.sources.lake import Lake, run_name
from tillhouse.sources.raw import get_latest_batch_key, list_objects

log = logging.getLogger(__name__)


class WorkflowRun:
    """A workflow run identified by its timestamp. To resume, execute it with the same timestamp.

    The selected batch and each completed stage are checkpointed in the lake. A resumed run skips
    completed stages and reuses that batch, even if a newer one has landed. An interrupted stage
    is safe to retry regardless of where it stopped.
    """

    def __init__(
        self, spark: SparkSession, lake_root: str, database: str, at: datetime
    ):
        self.spark = spark
        self.lake = Lake(spark, lake_root)
        self.warehouse = self.lake.warehouse(database)
        self.database = database
        self.at = as_utc(at)
        self.name = run_name("run", at)

    def execute(self, on_progress: Callable[[str], None] = lambda step: None) -> None:
        """Run the remaining stages. A failed stage raises and aborts the run.

        ``on_progress`` is called with the name of each completed stage and each loaded table.
        """
        stages = {
            "discover": self._discover,
            "clean": self._clean,
            "publish": self._publish,
            "load": lambda: self._load(on_progress),
        }
        if self._recall("finished") is not None:
            return
        with self.lake.noticed(self.name):
            for stage, run_stage in stages.items():
                if self._recall(stage) is None:
                    log.info("%s: %s started", self.name, stage)
                    result = run_stage()
                    on_progress(stage)
                    self._note(stage, result)
        self._note("finished", {})

    def report(self) -> DataFrame:
        """Return per-stage metrics: stage, n_rows and, for silver and fact_sales, revenue."""
        cleaned = self._recall("clean")
        published = self._recall("publish")
        if cleaned is None or published is None:
            raise RuntimeError(f"{self.name} has not published anything yet")
        warehouse = self.warehouse
        warehouse.create_tables()

        lake_stages = self.spark.sql(
            """
            VALUES ('raw', bigint(:rows_read), NULL),
                   ('cleaned', bigint(:rows_kept), NULL),
                   ('silver', bigint(:silver_rows), double(:revenue))
                AS stages (stage, n_rows, revenue)
            """,
            {
                **cleaned,
                "silver_rows": published["rows_read"],
                "revenue": published["revenue"],
            },
        )
        dimensions = count_rows_per_stage(
            {table.name: warehouse.read(table.name) for table in DIMENSIONS}
        )
        facts = warehouse.read(FACT_SALES.name).select(
            lit(FACT_SALES.name).alias("stage"), *control_totals()
        )
        return union_all([lake_stages, dimensions, facts])

    @cached_property
    def _objects(self) -> DataFrame:
        """Cached listing of the landing directory, shared across stages."""
        return list_objects(self.spark, self.lake.landing)

    def _discover(self) -> dict:
        update_schema(
            self._objects, self.lake.landing, self.database, self.lake.raw_schema
        )
        return {}

    def _clean(self) -> dict:
        checkpointed_batch = self._recall("batch")
        batch = checkpointed_batch or {
            "object_key": get_latest_batch_key(
                self.spark, self.lake.landing, self._objects
            ),
            "at": self.at.isoformat(),
        }
        if checkpointed_batch is None:
            self._note("batch", batch)
        ingested = ingest_batch(
            self.spark,
            self.lake.landing,
            batch["object_key"],
            self.lake.silver,
            self.at,
            is_retry=checkpointed_batch is not None,
        )
        return asdict(ingested)

    def _publish(self) -> dict:
        return asdict(publish_newest_day(self.spark, self.lake.silver, self.lake.gold))

    def _load(self, on_loaded: Callable[[str], None]) -> dict:
        replace_tables(self.spark, self.lake.gold, self.database, on_loaded=on_loaded)
        return {}

    def _note(self, checkpoint_name: str, state: dict) -> None:
        self.lake.storage.write_text(
            self._note_path(checkpoint_name), json.dumps(state)
        )

    def _recall(self, checkpoint_name: str) -> dict | None:
        text = self.lake.storage.read_text(self._note_path(checkpoint_name))
        return json.loads(text) if text else None

    def _note_path(self, checkpoint_name: str) -> str:
        return files.join(self.lake.runs, self.name, f"{checkpoint_name}.json")


def run_workflow(
    spark: SparkSession, lake_root: str, database: str, at: datetime | None = None
) -> DataFrame:
    """Execute or resume the run for timestamp ``at`` (default: now) and return its report."""
    run = WorkflowRun(spark, lake_root, database, at or datetime.now(UTC))
    run.execute()
    return run.report()
