"""End-to-end streaming service for one topic: archive, fact table, drill-down table and dashboard."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.functions.measures import sum_columns
from trunkline.functions.times import HOUR, floor_time
from trunkline.plans.enrichment import fact_rows
from trunkline.settings import Settings, SettingsError
from trunkline.sinks.drilldown import PHONE_COLUMNS, LiveDrilldown
from trunkline.sinks.fact_table import add_facts
from trunkline.streaming.archive import read_archive, start_archive
from trunkline.streaming.dashboards import VendorDashboard
from trunkline.streaming.fact_load import FactLoad, open_fact_sink
from trunkline.streaming.streaks import StreakDetector
from trunkline.workspace import materialize

_CONTROL_COUNTS = (
    "archived",
    "calls",
    "fact_rows",
    "drilldown_rows",
    "dashboard_seizures",
)


class ReconciliationError(RuntimeError):
    """Raised when control totals do not match across the service's outputs."""


class Service(FactLoad):
    """Extends the fact load with three more outputs and optional vendor outage detection.

    Each micro-batch is parsed and enriched once for the fact table, drill-down table and dashboard.
    Each sink tracks its last committed batch, so after a failure between writes only the missing
    writes are applied. The archive runs as a separate query and does not wait for enrichment.
    """

    def __init__(self, settings: Settings):
        settings.require("archive_folder", "drilldown_folder", "dashboard_folder")
        super().__init__(settings)
        self.dashboard = VendorDashboard(
            settings.dashboard_folder, settings.window_minutes, settings.excluded_causes
        )
        self._drilldown: LiveDrilldown | None = None

    def drilldown(self, spark: SparkSession) -> LiveDrilldown:
        """Return the drill-down table, registered in the session catalog."""
        return LiveDrilldown(
            spark, self.settings.drilldown_folder, self.settings.drilldown_table
        )

    def start(self, spark: SparkSession, drain: bool = False) -> list[StreamingQuery]:
        """Start the fact load and archive queries."""
        self._drilldown = self.drilldown(spark)
        load_queries = super().start(spark, drain)
        schedule = self.settings.schedule("archive", drain)
        return [
            *load_queries,
            start_archive(
                self.topic.stream(spark), self.settings.archive_folder, schedule
            ),
        ]

    def write(self, attempts: DataFrame, batch_id: BatchIdentifier) -> int:
        """Write a micro-batch to each sink that has not committed it, using the ids assigned by the fact table."""
        table = open_fact_sink(attempts.sparkSession, self.settings)
        rows = fact_rows(
            attempts, "message_id", "arrived_at", "e_rel_cause", *PHONE_COLUMNS
        )
        if table.holds(batch_id):
            assigned_ids = table.given_ids(batch_id)
            rows = rows.join(assigned_ids, ["message_id", "route"])
            row_count = assigned_ids.count()
        else:
            rows, row_count = add_facts(table, rows, batch_id)
        self._drilldown.add(rows, batch_id, self.settings.local_zone)
        self.dashboard.add(
            rows.withColumn("connected", col("connected") == 1), batch_id
        )
        if self.settings.streak_folder:
            StreakDetector(self.settings.streak_folder).flush(rows, batch_id)
        return row_count

    def control_totals(self, spark: SparkSession, since: date = date.min) -> DataFrame:
        """Return each output's record counts per arrival hour, for the messages the service loaded.

        Corrected rows still count toward the hour they were originally loaded with. Hours before the date
        ``since`` are excluded, to allow for outputs whose older data has expired.
        """
        settings = self.settings
        if settings.clock != "arrival" or 60 % settings.window_minutes:
            raise SettingsError(
                "hourly totals need the arrival clock and windows that divide an hour"
            )
        loaded_facts = open_fact_sink(spark, settings).loaded_rows()
        drilldown = self.drilldown(spark).read()
        outputs = [
            read_archive(spark, settings.archive_folder).selectExpr(
                "arrived_at AS at", "1L AS archived"
            ),
            loaded_facts.selectExpr(
                "loaded_ts AS at", "1L AS fact_rows", "bigint(early_event = 0) AS calls"
            ),
            drilldown.selectExpr("call_ts AS at", "1L AS drilldown_rows"),
            self.dashboard.read(spark).selectExpr(
                "window_start AS at", "seizures AS dashboard_seizures"
            ),
        ]
        return (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                outputs,
            )
            .filter(f"at >= timestamp_ntz'{since.isoformat()}'")
            .fillna(0, list(_CONTROL_COUNTS))
            .groupBy(floor_time("at", HOUR).alias("hour_start"))
            .agg(*sum_columns(*_CONTROL_COUNTS))
            .selectExpr(
                "hour_start",
                "archived",
                "archived - calls AS dropped",
                *_CONTROL_COUNTS[1:],
            )
        )

    def reconcile(self, spark: SparkSession, since: date = date.min) -> DataFrame:
        """Return the control totals, raising ``ReconciliationError`` on a mismatch. The service must be caught up."""
        totals = materialize(self.control_totals(spark, since))
        mismatches = totals.filter(
            "dropped < 0 OR drilldown_rows <> fact_rows OR dashboard_seizures <> fact_rows"
        )
        first_mismatch = mismatches.orderBy("hour_start").first()
        if first_mismatch:
            raise ReconciliationError(
                f"the outputs disagree, first in {first_mismatch.asDict()}"
            )
        return totals
