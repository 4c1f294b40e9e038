"""Replay record files to a topic, for switches that deliver files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from trunkline.sources.delimited import stream_lines
from trunkline.sources.replay import FILES_PER_BATCH
from trunkline.sources.topics import Topic
from trunkline.streaming.batches import Schedule, start_foreach_batch


def start_file_replay(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    schedule: Schedule,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Publish each line of each file in ``folder`` as one message, without validating its content.

    New files are picked up as they appear, and processed files are not reread after a restart.
    """
    return start_foreach_batch(
        stream_lines(spark, folder, files_per_batch), topic.publish, schedule
    )
