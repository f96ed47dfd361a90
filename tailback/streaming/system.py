"""The end-to-end pipeline: both warning jobs and their consumer, sharing one warning channel."""

from pyspark.sql import SparkSession

from tailback.config import DEFAULT_SETTINGS, Settings
from tailback.sources.channels import KafkaChannel, LinesChannel, StartPosition
from tailback.streaming.consumer import Consumer
from tailback.streaming.runner import Run, await_queries
from tailback.streaming.warning_jobs import start_intersection_job, start_segment_job


def run_system(
    spark: SparkSession,
    run: Run,
    warning_channel: LinesChannel | KafkaChannel,
    consumer: Consumer,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Run all three jobs, each with its own checkpoint, until they finish or one fails.

    Without a trigger interval, the consumer starts after the producers finish, so it misses no
    warnings.
    """
    consumer_run = Run(
        warning_channel, run.progress, StartPosition.OLDEST, run.interval
    ).part("consumer")
    jobs = [
        lambda: start_segment_job(
            spark, run.part("segments"), [warning_channel], settings
        ),
        lambda: start_intersection_job(
            spark, run.part("intersections"), [warning_channel], settings
        ),
        lambda: consumer.start(spark, consumer_run),
    ]
    for concurrent_jobs in [jobs] if run.interval else [jobs[:2], jobs[2:]]:
        await_queries(start() for start in concurrent_jobs)
