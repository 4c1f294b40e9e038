"""Failure recovery drill for the fact load, used to validate a new cluster or file system."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from trunkline.deliveries import BatchIdentifier
from trunkline.settings import Settings
from trunkline.streaming.fact_load import FactLoad

_INJECTED_FAILURE_MESSAGE = (
    "planned stop between a write and the saving of its progress"
)


class _InterruptedLoad(FactLoad):
    def flush(self, messages: DataFrame, batch_id: BatchIdentifier) -> None:
        super().flush(messages, batch_id)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


def run_recovery_drill(spark: SparkSession, settings: Settings) -> None:
    """Load the topic with an injected failure; the fact table must match that of an uninterrupted run.

    The load fails after a micro-batch is written but before it is committed to the checkpoint.
    It is then restarted and run to completion, and finally run once more with no new input.
    """
    try:
        _InterruptedLoad(settings).drain(spark)
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    FactLoad(settings).drain(spark)
    FactLoad(settings).drain(spark)
