"""Verify that results are unchanged when Spark retries tasks that fail after producing output."""

import json
import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from orderloom.llm import reports
from orderloom.session import SESSION_SETTINGS
from tests.llm.corpus import collect_rows

REPORTS = [
    reports.simhash_groups,
    reports.url_verdicts,
    reports.token_file_contents,
    reports.toxicity_scores,
    reports.repeated_passages,
]


def run_reports(spark: SparkSession, data_dir: str) -> list[list[tuple]]:
    return [collect_rows(report(spark, data_dir), "*") for report in REPORTS]


def results_with_dying_tasks(
    data_dir: str, shared: str, events: str
) -> list[list[tuple]]:
    """Run the reports with a failure injected into the first attempt of each mapInArrow task.

    Must run in a separate process, because task retries can only be enabled on a new session.
    """
    original_map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    DataFrame.mapInArrow = map_in_arrow_with_failure
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": shared,
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": events,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.log.level": "OFF",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master("local[2,2]").config(
        map=SESSION_SETTINGS | settings
    )
    with builder.getOrCreate() as spark:
        return run_reports(spark, data_dir)


def count_failed_tasks(events: Path) -> int:
    (event_log,) = events.glob("local-*")
    task_end_events = (
        line
        for line in event_log.read_text().splitlines()
        if "SparkListenerTaskEnd" in line
    )
    return sum(json.loads(line)["Task Info"]["Failed"] for line in task_end_events)


def test_task_retries_produce_identical_results(spark, small_data, tmp_path_factory):
    shared_dir, event_log_dir = map(tmp_path_factory.mktemp, ("shared", "events"))
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(
            results_with_dying_tasks, small_data, str(shared_dir), str(event_log_dir)
        )
        assert run_reports(spark, small_data) == retry_future.result()
    assert count_failed_tasks(event_log_dir) >= len(REPORTS)

    (tokens_dir,) = shared_dir.glob("tokens-*")
    assert (
        len(list(tokens_dir.glob("*.zst")))
        == 2 * spark.read.parquet(f"{tokens_dir}/manifest").count()
    )
