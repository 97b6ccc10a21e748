"""Reprocess quarantined orders with relaxed validation rules."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json, try_variant_get, when

from orderloom.functions.addresses import split_address_anchored, parse_anchored_parts
from orderloom.operators import enrich
from orderloom.operators.delivery import OrderRules, make_append_writer, route_orders
from orderloom.plans.orders.loading import quarantine_rejects
from orderloom.schemas import ORDER_WITHOUT_CHARGES_SCHEMA
from orderloom.session import materialize, new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.sinks import OrderSinks
from orderloom.sources.table import PARTITION_COLUMN, Table

_CHARGE_FIELDS = ("cost_shipping", "cost_tax")
_CLAIM_PREFIX = "redrive-"
_REPORT_FIELDS = (
    "order_id",
    "order_currency",
    "order_city",
    "order_zip_code",
    "cost_total",
)


def check_messages_leniently(messages: DataFrame) -> DataFrame:
    """Validate messages like ``validate_messages``, with two rules relaxed.

    Shipping and tax may be quoted plain decimals, and address parsing falls back to the anchored
    rule when the positional rule fails.
    """
    fallback = parse_anchored_parts(col("_anchored"))
    address_ok = col("order_city").isNotNull()
    return (
        _decode_quoted_charges(messages)
        .transform(enrich.split_names)
        .transform(enrich.split_addresses)
        .withColumn("_anchored", split_address_anchored(col("order_address")))
        .withColumns({name: coalesce(name, part) for name, part in fallback.items()})
        .transform(enrich.total_costs)
        .withColumn(
            "reject_reason", enrich.first_reject_reason(col("readable"), address_ok)
        )
        .drop("_anchored")
    )


def redrive(sinks: OrderSinks, stock_per_item: bool = False) -> DataFrame:
    """Deliver each quarantined message that now passes validation once; return all outcomes.

    Recovered messages are first moved to a claim partition, whose name is the idempotency key for
    their writes. The next run can therefore complete an interrupted one without duplicates.
    """
    quarantine = sinks.rejects
    rules = OrderRules(stock_per_item=stock_per_item)
    outcomes = materialize(_get_redrive_outcomes(quarantine.read()))
    if not outcomes.filter(col("outcome") == "recovered").isEmpty():
        _claim_recovered(quarantine)
    for partition in quarantine.partitions():
        if partition.startswith(_CLAIM_PREFIX):
            recovered = materialize(_deduplicate_rejects(quarantine.read([partition])))
            route_orders(
                check_messages_leniently(recovered),
                sinks,
                make_append_writer(partition),
                rules,
            )
            quarantine.rewrite(
                lambda df: df.limit(0), [partition], partition=col(PARTITION_COLUMN)
            )
    return outcomes


def reject_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid stored messages, redrive them and return the outcome of each."""
    sinks = OrderSinks.under(spark, new_scratch_path(spark, "redrive"))
    quarantine_rejects(read_dataset(spark, data_dir, "order_messages"), sinks.rejects)
    return redrive(sinks)


def _decode_quoted_charges(messages: DataFrame) -> DataFrame:
    schema = ", ".join(
        [ORDER_WITHOUT_CHARGES_SCHEMA, *(f"{name} variant" for name in _CHARGE_FIELDS)]
    )

    def is_valid_amount(name: str) -> Column:
        json_value = coalesce(to_json(name), lit("null"))
        return json_value.rlike(r'\A(?:null|-?[0-9].*|"[0-9]+(?:\.[0-9]+)?")\z')

    shipping_ok, tax_ok = map(is_valid_amount, _CHARGE_FIELDS)
    return enrich.decode(messages, schema).withColumns(
        {
            "readable": col("readable") & shipping_ok & tax_ok,
            **{name: try_variant_get(name, "$", "double") for name in _CHARGE_FIELDS},
        }
    )


def _deduplicate_rejects(rejects: DataFrame) -> DataFrame:
    """Drop redeliveries. Messages without an id cannot be identified as duplicates and are kept."""
    has_id = col("message_id").isNotNull()
    return rejects.filter(has_id).distinct().unionByName(rejects.filter(~has_id))


def _get_redrive_outcomes(rejects: DataFrame) -> DataFrame:
    validated = check_messages_leniently(
        _deduplicate_rejects(rejects).withColumnRenamed("reject_reason", "first_reason")
    )
    is_recovered = col("reject_reason").isNull()
    return validated.select(
        "message_id",
        "first_reason",
        coalesce("reject_reason", lit("recovered")).alias("outcome"),
        *(when(is_recovered, col(name)).alias(name) for name in _REPORT_FIELDS),
    )


def _claim_recovered(quarantine: Table) -> None:
    def flag_recovered(rejects: DataFrame) -> DataFrame:
        validated = check_messages_leniently(
            rejects.withColumnRenamed("reject_reason", "first_reason")
        )
        return validated.withColumns(
            {
                "recovered": col("reject_reason").isNull(),
                "reject_reason": col("first_reason"),
            }
        )

    claim_partition = when(col("recovered"), f"{_CLAIM_PREFIX}{uuid.uuid4().hex}")
    unclaimed = [
        name for name in quarantine.partitions() if not name.startswith(_CLAIM_PREFIX)
    ]
    quarantine.rewrite(
        flag_recovered,
        unclaimed,
        partition=claim_partition.otherwise(col(PARTITION_COLUMN)),
    )
