"""The shop's datasets, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA

# Schemas by dataset name. Timestamps are timezone-naive and represent UTC.
SCHEMAS = {
    "order_messages": """
        message_id bigint, publish_time timestamp_ntz, shopper_id bigint, value binary""",
    "order_archive": f"archive_id bigint, received_at timestamp_ntz, {ORDER_SCHEMA}, charged_back boolean",
    "payment_history": f"{PAYMENT_SCHEMA}, currency string, written_at timestamp_ntz",
    "stock_messages": "message_id bigint, publish_time timestamp_ntz, value string",
    "stock_movements": """
        movement_id bigint, item_id string, moved_at timestamp_ntz,
        kind string, quantity int, unit_cost double""",
    "products": """
        item_id string, item_name string, category string, weight_grams int, replaced_by string""",
    "shoppers": """
        shopper_id bigint, customer_name string, postal_address string,
        erase_requested_at timestamp_ntz""",
    "checkouts": """
        checkout_id bigint, shopper_id bigint, order_id string, placed_at timestamp_ntz,
        order_currency string, customer_ip string, cost_shipping double, cost_tax double""",
    "cart_lines": "checkout_id bigint, line_no int, item_id string, price double",
    "fx_rates": "rate_date date, currency string, usd_per_unit double, published_at timestamp_ntz",
    "postal_codes": "zip_code string, city string, state_code string",
    "ip_blocks": """
        block_id bigint, first_ip bigint, last_ip bigint,
        country string, local_currency string, network_kind string""",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one dataset as a batch, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
