"""Edge-case rows for every dataset: nulls, ties, duplicates, boundaries and malformed payloads.

All data, including the corrupted text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.datasets import SCHEMAS, dataset_path
from tests.samples import (
    archived,
    at,
    cart,
    message,
    movement,
    payload,
    payment,
    stock_message,
)

FIRST_ID = 9_000_000
NAMES = [
    "Ana Diaz",
    "ANA  DIAZ",
    " Ana Diaz",
    "Émile Zoë",
    "Li\xa0Wu",
    "Cher",
    "",
    " ",
    None,
]
CURRENCIES = ["USD", "USD", "EUR", "GBP", "CAD", "USA", " usd ", "", None]
ORDER_IDS = [
    "7",
    "007",
    "0",
    "",
    "A-7",
    "-7",
    " 7",
    "9223372036854775807",
    "9" * 19,
    "７",
    None,
]
IPS = [
    "10.0.0.1",
    "10.0.1.255",
    "010.000.002.003",
    "0.0.0.0",
    "256.1.1.1",
    "::1",
    "",
    None,
]
ITEMS = ["00001", "00002", "70001", "70002", "70003", "7", "", "é", None]
TIMES = [
    "01/Jul/2024:00:10:00",
    "30/Jun/2024:00:00:00",
    "31/Feb/2024:00:00:00",
    "noon",
    None,
]
ADDRESS_WORDS = [
    "12",
    "１２",
    "Oak St",
    "Salem",
    "APO",
    "OR",
    "97301",
    "97301-1234",
    "",
    "é",
]
ADDRESS_SEPARATORS = [" ", " ", ", ", ", ", ",", " ,", "  ", "\t", "\n", "\xa0"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[" + payload() + b"]",
    payload()[:-9],
    payload() + b" x",
    payload() + b"," + payload(),
    payload()[:-1] + b",}",
    payload().replace(b'"', b"'"),
    payload().replace(b"Ines", b"In\xe9s"),
    payload(cost_tax="2.5"),
    payload(cost_tax=float("nan")),
    payload(order_items=[1]),
    payload(order_items={}),
    payload(order_id=42, gift=True, device={"order_id": "x"}, tags=[], coupon=None),
]


def write_edge_case_datasets(base_dir: Path, data_dir: Path) -> None:
    """Write each dataset in ``base_dir`` to ``data_dir`` with edge-case rows randomly mixed in."""
    draw = random.Random(5)
    for name in SCHEMAS:
        base_table = pq.read_table(dataset_path(base_dir, name))
        rows = base_table.to_pylist() + _BUILDERS[name](draw)
        draw.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, base_table.schema), dataset_path(data_dir, name)
        )


def _random_address(draw):
    if draw.random() < 0.4:
        return draw.choice([f"{draw.randrange(9)} Elm Rd, Salem, OR 97301", "", None])
    words = [draw.choice(ADDRESS_WORDS) for _ in range(draw.randrange(5))]
    words += ["OR", "97301"] * draw.randrange(2)
    return "".join(draw.choice(ADDRESS_SEPARATORS) + word for word in words)[
        1:
    ] + " " * draw.randrange(2)


def _order(draw):
    items = cart(
        *draw.choices(ITEMS, k=draw.randrange(4)), price=draw.choice([1.0, 2.004, -3.0])
    )
    return {
        "customer_name": draw.choice(NAMES),
        "customer_time": draw.choice(TIMES),
        "customer_ip": draw.choice(IPS),
        "order_id": draw.choice(ORDER_IDS),
        "order_currency": draw.choice(CURRENCIES),
        "order_address": _random_address(draw),
        "order_items": draw.choice(
            [items] * 12 + [None, [None], cart("7", price=None)]
        ),
        "cost_tax": draw.choice([2.5] * 9 + [None]),
    }


def _random_timestamp(draw):
    """Return a random timestamp at 5-minute granularity, so ties and exact boundaries are common."""
    return at(days=draw.choice([0, 0, 0, 1, 2, 40]), minutes=5 * draw.randrange(25))


def _with_duplicates(draw, rows):
    return rows + draw.sample(rows, len(rows) // 5)


def _order_messages(draw):
    payloads = MALFORMED_PAYLOADS + [payload(**_order(draw)) for _ in range(600)]
    rows = [
        message(
            FIRST_ID + i,
            _random_timestamp(draw),
            draw.choice([1, 2, 3, FIRST_ID, -5, None]),
            value,
        )
        for i, value in enumerate(payloads)
    ]
    return _with_duplicates(draw, rows) + [
        message(FIRST_ID - 1, at(days=60), customer_time=None)
    ]


def _order_archive(draw):
    orders = _with_duplicates(draw, [_order(draw) for _ in range(900)])
    item_ids = [str(i) for i in range(80_000, 80_040)]
    orders += [
        {"order_items": cart(*draw.sample(item_ids, size))} for size in range(14, 24)
    ]
    orders += [{"order_id": "zero", "cost_tax": zero} for zero in (0.0, -0.0)]
    for i in range(12):
        shared_fields = {
            "customer_ip": f"ip {i // 2}",
            "order_address": f"Lot {(i + 1) // 2}",
        }
        orders.append(
            {
                "customer_name": f"Link {i}",
                "charged_back": i in (0, 10),
                **shared_fields,
            }
        )
    return [
        archived(FIRST_ID + i, _random_timestamp(draw), **fields)
        for i, fields in enumerate(orders)
    ]


def _payment_history(draw):
    def random_address_struct():
        fields = {
            "order_city": draw.choice(
                ["Salem", "salem", "Salém", "Slm", "Xanadu", "", None]
            ),
            "order_state_code": draw.choice(["OR", "or", "", None]),
            "order_zip_code": draw.choice([7301, 7302, 0, -1, 100_000, None]),
        }
        return draw.choice([fields] * 6 + [{}, None])

    rows = [
        payment(
            order_id=draw.choice([7, 8, 9, -7, None]),
            order_address=random_address_struct(),
            customer_first_name=draw.choice(
                ["Ana", "ANA", "émile", "a|b", "a", "", None]
            ),
            customer_last_name=draw.choice(["Diaz", "ZOË", "c", "b|c", "", None]),
            customer_ip=draw.choice(IPS),
            cost_total=draw.choice([10.0, 10.004, 12.5, 0.0, 0.004, -4.0, 9e9, None]),
            currency=draw.choice(["USD", "USD", "EUR", "usd", "CHF", ""]),
            written_at=_random_timestamp(draw),
        )
        for _ in range(300)
    ]
    return _with_duplicates(draw, rows) + [
        {**row, "written_at": at(days=45)} for row in rows[:20]
    ]


def _stock_messages(draw):
    item_ids = [*ITEMS, 1, 7, 70001, 10**20]
    order_ids = [*ORDER_IDS, 8, -8, 8.0]
    rows = [
        stock_message(
            FIRST_ID + i,
            _random_timestamp(draw),
            draw.choice(
                [draw.choices(item_ids, k=draw.randrange(5))] * 9 + [None, "00001"]
            ),
            draw.choice(order_ids),
        )
        for i in range(300)
    ]
    for row, suffix in zip(rows, [" x", "}", ",{}", " \n"]):
        row["value"] += suffix
    return _with_duplicates(draw, rows) + [
        {"message_id": FIRST_ID - 1, "publish_time": at()}
    ]


def _stock_movements(draw):
    return [
        movement(
            FIRST_ID + i,
            draw.choice([*ITEMS[2:-1], "unsold"]),
            at(minutes=5 * draw.randrange(15)),
            draw.choice(["count", "delivery", "delivery", "COUNT"]),
            draw.choice([0, 1, 3, 12, -2, None]),
            draw.choice([1.5, 2.254, None]),
        )
        for i in range(120)
    ] + [
        movement(FIRST_ID - i, "bulk", at(), "delivery", 2**31 - 1, 1.0) for i in (1, 2)
    ]


def _products(draw):
    successors = {
        "self": "self",
        "a": "b",
        "b": "a",
        "into": "a",
        "lost": "nowhere",
        "": "00001",
    }
    successors.update(
        {f"old{i}": f"old{i + 1}" for i in range(9)}, old9="", before_lost="lost"
    )
    return [
        {"item_id": item, "replaced_by": successor}
        for item, successor in successors.items()
    ]


def _shoppers(draw):
    return [
        {
            "shopper_id": FIRST_ID + i,
            "customer_name": name,
            "postal_address": draw.choice(
                ['1 "Elm" Rd\r\nSalem, OR 97301', "x", "", None]
            ),
            "erase_requested_at": _random_timestamp(draw),
        }
        for i, name in enumerate(NAMES * 2)
    ]


def _checkouts(draw):
    return [
        {
            **_order(draw),
            "checkout_id": FIRST_ID + i,
            "shopper_id": draw.choice([1, -1, None, *range(FIRST_ID, FIRST_ID + 12)]),
            "placed_at": draw.choice([datetime(2024, 3, 10, 2, 30, 59, 999_999), None]),
            "cost_shipping": 1.0,
        }
        for i in range(60)
    ]


def _cart_lines(draw):
    rows = [
        {
            "checkout_id": FIRST_ID + draw.randrange(20, 70),
            "line_no": draw.choice([1, 2, None]),
            "item_id": draw.choice(ITEMS),
            "price": draw.choice([1.0, -2.0, 3.0] * 3 + [None]),
        }
        for _ in range(200)
    ]
    return _with_duplicates(draw, rows)


def _fx_rates(draw):
    return [
        {
            "rate_date": date(2024, 7, 13)
            + timedelta(days=draw.choice([-200, 0, 5, 90])),
            "currency": draw.choice(["EUR", "USD", "CHF"]),
            "usd_per_unit": draw.choice([1.25, 1.5, 0.0, -1.0, None]),
            "published_at": at(days=draw.randrange(2)),
        }
        for _ in range(60)
    ]


def _postal_codes(draw):
    entries = [
        ("07301", "Salem", "OR"),
        ("07301", "SALEM", "WA"),
        ("07301", "Salem", "CA"),
    ]
    entries += [("07302", None, "OR"), ("07302", "Salem", None), ("00000", "", "")]
    return [dict(zip(("zip_code", "city", "state_code"), entry)) for entry in entries]


def _ip_blocks(draw):
    base_ip = 10 << 24
    bounds = [
        (-9, 0),
        (base_ip, base_ip + 511),
        (base_ip + 1, base_ip + 512),
        (base_ip + 511, base_ip + 511),
    ]
    bounds += [(base_ip + 600, base_ip), (base_ip + 516, 2**40)]
    return [
        {
            "block_id": FIRST_ID + i,
            "first_ip": first,
            "last_ip": last,
            "country": f"Land {i}",
        }
        for i, (first, last) in enumerate(bounds)
    ]


_BUILDERS = {
    "order_messages": _order_messages,
    "order_archive": _order_archive,
    "payment_history": _payment_history,
    "stock_messages": _stock_messages,
    "stock_movements": _stock_movements,
    "products": _products,
    "shoppers": _shoppers,
    "checkouts": _checkouts,
    "cart_lines": _cart_lines,
    "fx_rates": _fx_rates,
    "postal_codes": _postal_codes,
    "ip_blocks": _ip_blocks,
}
