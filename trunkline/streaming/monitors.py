"""Standalone streaming jobs that can consume the topic alongside the fact load."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from trunkline.settings import Settings
from trunkline.streaming.callbacks import CallbackMatcher
from trunkline.streaming.closed_windows import ClosedWindowSink
from trunkline.streaming.dashboards import EventTimeDashboard, RouteHealthDashboard
from trunkline.streaming.dedup import Deduplicator
from trunkline.streaming.redials import RedialSessionizer

_PERIOD_MONITORS = {
    "callbacks": CallbackMatcher,
    "dedup": Deduplicator,
    "redials": RedialSessionizer,
}
MONITORS = (*_PERIOD_MONITORS, "closed-windows", "event-time-asr", "route-health")


def start_monitor(
    spark: SparkSession, name: str, settings: Settings, root: str, drain: bool
) -> StreamingQuery:
    """Start one of ``MONITORS`` with its own checkpoint, writing its tables under ``root``."""
    messages = settings.topic().stream(spark)
    layout = settings.record_layout()
    schedule = settings.schedule(name, drain)
    if name in _PERIOD_MONITORS:
        job = _PERIOD_MONITORS[name](
            root, period_minutes=settings.period_minutes, layout=layout
        )
    elif name == "closed-windows":
        job = ClosedWindowSink(
            root,
            settings.window_minutes,
            settings.grace_minutes,
            settings.excluded_causes,
            layout,
        )
    elif name == "event-time-asr":
        job = EventTimeDashboard(
            root, settings.window_minutes, settings.grace_minutes, layout
        )
    else:
        geography = settings.dimensions(spark)("geography_dim")
        return RouteHealthDashboard(root, settings.window_minutes, layout=layout).start(
            messages, geography, schedule
        )
    return job.start(messages, schedule)
