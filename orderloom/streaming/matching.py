"""Match stock updates to payments with a stream-stream join.

This is a full outer join that never drops late data. Matched pairs are final and append-only.
Unmatched rows are stored by hour and deleted when a matching row arrives.
"""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, isnull, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.times import time_slot
from orderloom.operators.joins import lookup, hint_shuffle_if_large, union_by_name
from orderloom.operators.stock import extract_order_ids
from orderloom.session import cached, materialize, run_concurrently, new_scratch_path
from orderloom.sources.replay import replay_dataset
from orderloom.sources.table import Table
from orderloom.streaming.merging import HOUR, Ledger, open_message_ledger
from orderloom.streaming.runner import StreamSettings, start_foreach_batch

MATCH_SCHEMA = """
    status string, order_id bigint, message_id bigint, publish_time timestamp_ntz,
    currency string, cost_total double, written_at timestamp_ntz"""


def start_matching(
    stock_messages: DataFrame,
    payments: DataFrame,
    match_table: Table,
    settings: StreamSettings,
    tolerance: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Start a full outer join on order id within ``tolerance`` into a ``MATCH_SCHEMA`` table."""
    updates = extract_order_ids(stock_messages)
    payments = payments.select("order_id", "currency", "cost_total", "written_at")
    update_ledger = open_message_ledger(updates, settings)
    payment_ledger = Ledger(
        settings.state_table("payments", payments), "written_at", ["written_at"]
    )
    unmatched_ledger = Ledger(match_table, coalesce("publish_time", "written_at"))

    def match_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            writes = [
                partial(
                    update_ledger.add_unseen,
                    batch_df.dropna(subset="message_id"),
                    label,
                ),
                partial(
                    payment_ledger.add, batch_df.dropna(subset="written_at"), label
                ),
            ]
            update_batch, payment_batch = run_concurrently(
                batch_df.sparkSession, writes
            )
        update_hours = _expand_hours(update_batch.hours, tolerance)
        payment_hours = _expand_hours(payment_batch.hours, tolerance)

        new_updates = hint_shuffle_if_large(update_batch.rows, update_batch.size)
        prior_updates = update_ledger.during(payment_hours).join(
            new_updates, "message_id", "left_anti"
        )
        pairs = [
            _join_updates_to_payments(
                new_updates, payment_ledger.during(update_hours), tolerance
            ),
            _join_updates_to_payments(
                prior_updates,
                hint_shuffle_if_large(payment_batch.rows, payment_batch.size),
                tolerance,
            ),
        ]
        match_table.append(union_by_name(pairs), f"{label}.pairs", "matched")

        matched_keys = _unpivot_pairs(match_table.read(label=f"{label}.pairs"))
        drop_matched = partial(_filter_by_match, sides=matched_keys, how="left_anti")
        status = when(isnull("written_at"), "no_payment").otherwise("no_stock_update")
        unmatched = drop_matched(
            union_by_name([update_batch.rows, payment_batch.rows])
        ).withColumn("status", status)
        newly_matched = _filter_by_match(
            unmatched_ledger.during(update_hours | payment_hours),
            matched_keys,
            "left_semi",
        )
        unmatched_ledger.revise(
            newly_matched, drop_matched, materialize(unmatched), label
        )

    return start_foreach_batch(
        union_by_name([updates, payments]), match_batch, settings
    )


def stream_payment_stock_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored stock updates and payments; return matched pairs and unmatched rows."""
    match_table = Table(
        spark, new_scratch_path(spark, "matches"), MATCH_SCHEMA, sole_writer=True
    )
    start_matching(
        replay_dataset(spark, data_dir, "stock_messages"),
        replay_dataset(spark, data_dir, "payment_history"),
        match_table,
        StreamSettings.for_one_run(spark),
    ).awaitTermination()
    return match_table.read()


def _expand_hours(hours: list[int], tolerance: timedelta) -> set[int]:
    max_offset = math.ceil(tolerance / HOUR)
    return {
        hour + offset for hour in hours for offset in range(-max_offset, max_offset + 1)
    }


def _join_updates_to_payments(
    updates: DataFrame, payments: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join on order id and time slot, so hot keys are only compared with rows close in time."""
    publish_time = F.col("publish_time")
    written_at = F.col("written_at")
    max_gap = lit(tolerance)
    to_slot = partial(time_slot, length=max(2 * tolerance, timedelta(seconds=1)))
    candidate_slots = explode(
        sequence(to_slot(written_at - max_gap), to_slot(written_at + max_gap))
    )
    return (
        updates.withColumn("slot", to_slot(publish_time))
        .join(payments.withColumn("slot", candidate_slots), ["order_id", "slot"])
        .filter(F.abs(publish_time - written_at) <= max_gap)
        .withColumn("status", lit("matched"))
    )


def _unpivot_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct (order id, timestamp) keys of the updates and payments in ``pairs``."""
    keys = union_by_name(
        pairs.select("order_id", col) for col in ("publish_time", "written_at")
    )
    return hint_shuffle_if_large(keys.distinct(), 2 * pairs.count())


def _filter_by_match(rows: DataFrame, sides: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join update and payment ``rows`` against the matched keys in ``sides``."""
    return lookup(rows, sides, sides.columns, how)
