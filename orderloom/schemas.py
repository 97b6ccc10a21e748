"""Explicit schemas for messages and stored records. The library never infers a schema."""

ORDER_FIELDS = (
    "customer_name",
    "customer_time",
    "customer_ip",
    "order_id",
    "order_currency",
    "order_address",
    "order_items",
    "cost_shipping",
    "cost_tax",
)
NAME_FIELDS = ("customer_first_name", "customer_last_name")
ADDRESS_FIELDS = (
    "order_building_number",
    "order_street_name",
    "order_city",
    "order_state_code",
    "order_zip_code",
)
ENRICHED_FIELDS = (*ORDER_FIELDS, *NAME_FIELDS, *ADDRESS_FIELDS, "cost_total")
INTEGER_FIELDS = ("order_id", "order_building_number", "order_zip_code")

# Reasons for rejecting an order, listed in validation order.
REJECT_REASONS = ("bad_json", "bad_name", "bad_address", "bad_cost")

# Maps each settlement currency to its payment table.
PAYMENT_ROUTES = {
    "USD": "usd_order_payment_history",
    "EUR": "eur_order_payment_history",
    "GBP": "gbp_order_payment_history",
}

ORDER_WITHOUT_CHARGES_SCHEMA = """
    customer_name string, customer_time string, customer_ip string,
    order_id string, order_currency string, order_address string,
    order_items array<struct<id: string, name: string, price: double>>"""
ORDER_SCHEMA = f"{ORDER_WITHOUT_CHARGES_SCHEMA}, cost_shipping double, cost_tax double"

STOCK_UPDATE_SCHEMA = "order_id string, item_list array<string>"

PAYMENT_SCHEMA = """
    order_id bigint,
    order_address struct<
        order_building_number: bigint, order_street_name: string,
        order_city: string, order_state_code: string, order_zip_code: bigint>,
    customer_first_name string, customer_last_name string, customer_ip string, cost_total double"""
TIMESTAMPED_PAYMENT_SCHEMA = f"{PAYMENT_SCHEMA}, written_at timestamp_ntz"

OUTGOING_MESSAGE_SCHEMA = "value string"
MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp_ntz, value binary"
REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reject_reason string"
