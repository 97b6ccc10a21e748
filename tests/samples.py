"""Builders for small test inputs. All names, addresses and IPs in the tests are synthetic."""

import json
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from orderloom.sources.datasets import SCHEMAS

START = datetime(2024, 7, 1)
MISSING = object()


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def cart(*item_ids, price=10.0) -> list[dict]:
    return [{"id": item_id, "name": "Lamp", "price": price} for item_id in item_ids]


def order(**changes) -> dict:
    """Build a valid order totalling 27.50, then apply ``changes``; ``MISSING`` omits a field."""
    fields = {
        "customer_name": "Ines Varro",
        "customer_time": "01/Jul/2024:00:00:00",
        "customer_ip": "192.0.2.7",
        "order_id": "00420",
        "order_currency": "USD",
        "order_address": "12 Oak St Suite 5, Salem, OR 07301",
        "order_items": cart("00001", "00002"),
        "cost_shipping": 5.0,
        "cost_tax": 2.5,
        **changes,
    }
    return {name: value for name, value in fields.items() if value is not MISSING}


def payload(**changes) -> bytes:
    return json.dumps(order(**changes)).encode()


def message(
    message_id, publish_time=START, shopper_id=None, value=MISSING, **changes
) -> dict:
    return {
        "message_id": message_id,
        "publish_time": publish_time,
        "shopper_id": shopper_id,
        "value": payload(**changes) if value is MISSING else value,
    }


def archived(archive_id, received_at=START, **changes) -> dict:
    return {"archive_id": archive_id, "received_at": received_at, **order(**changes)}


def stock_message(message_id, publish_time, items, order_id="1") -> dict:
    value = json.dumps({"order_id": order_id, "item_list": items})
    return {"message_id": message_id, "publish_time": publish_time, "value": value}


def movement(movement_id, item_id, moved_at, kind, quantity, unit_cost=None) -> dict:
    return {
        "movement_id": movement_id,
        "item_id": item_id,
        "moved_at": moved_at,
        "kind": kind,
        "quantity": quantity,
        "unit_cost": unit_cost,
    }


def payment(**changes) -> dict:
    return {
        "order_id": 420,
        "order_address": {
            "order_city": "Salem",
            "order_state_code": "OR",
            "order_zip_code": 7301,
        },
        "customer_first_name": "Ines",
        "customer_last_name": "Varro",
        "customer_ip": "192.0.2.7",
        "cost_total": 27.5,
        "currency": "USD",
        "written_at": START,
        **changes,
    }


def make_dataset(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the named dataset's schema; missing fields are null."""
    return spark.createDataFrame(rows, StructType.fromDDL(SCHEMAS[name]))


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)
