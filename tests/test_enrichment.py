"""Tests for per-order decoding, field splitting, total calculation and validation."""

import json
import random
from datetime import datetime

from pyspark.sql.functions import col

from orderloom.functions.ips import ipv4_network, ipv4_number
from orderloom.functions.text import digits_to_long
from orderloom.functions.times import parse_customer_time
from orderloom.operators import enrich, outputs
from orderloom.operators.stock import extract_item_ids
from orderloom.schemas import ADDRESS_FIELDS, NAME_FIELDS, ORDER_FIELDS
from tests.samples import (
    MISSING,
    at,
    cart,
    make_dataset,
    message,
    payload,
    stock_message,
    collect_tuples,
)

REJECTED = None
SAME = object()

# (address, expected fields from the positional rule, expected fields from the anchored rule)
ADDRESSES = [
    (
        "38 Elm Way Suite 2, New Bay, WI 06550",
        "38|Elm Way Suite 2|New Bay|WI|06550",
        SAME,
    ),
    ("Oak Plaza, Salem, OR 97301", "|Oak Plaza|Salem|OR|97301", SAME),
    ("12B Oak St, Salem, OR 97301", "|12B Oak St|Salem|OR|97301", SAME),
    ("Unit 1234 Box 5678, DPO AP 96201", "|Unit 1234 Box 5678|DPO|AP|96201", SAME),
    (
        "PSC 12, Box 56, APO AE 09012",
        "|PSC 12|Box 56|APO|09012",
        "|PSC 12, Box 56|APO|AE|09012",
    ),
    (
        "12 Oak, Salem, OR 97301-1234",
        "12|Oak|Salem|OR 97301|97301-1234",
        "12|Oak|Salem|OR|97301",
    ),
    ("12 Oak,Salem,OR 97301", "12|Oak|Salem|OR 9|97301", "12|Oak|Salem|OR|97301"),
    (
        "12 Oak, Apt 4, Salem, OR 97301",
        "12|Oak|Apt 4|Sal|Salem",
        "12|Oak, Apt 4|Salem|OR|97301",
    ),
    ("12 Oak, Salem, OR 97301 ", "12|Oak|Salem|OR 97301|", "12|Oak|Salem|OR|97301"),
    (" 12 Oak, Salem, OR 97301", "|12 Oak|Salem|OR|97301", "12|Oak|Salem|OR|97301"),
    (", Salem, OR 97301", "||Salem||", "||Salem|OR|97301"),
    ("12 Oak, New York NY 10001", "|12 Oak|New|York|NY", "12|Oak|New York|NY|10001"),
    ("12, Salem, OR 97301", "12||Salem|OR|97301", "|12|Salem|OR|97301"),
    (
        "１２ Oak,\xa0Salem, OR 97301",
        "１２|Oak|Salem|OR|97301",
        "|１２ Oak|\xa0Salem|OR|97301",
    ),
    (
        "2\tOak\n$1\\, Bend, OR 97301",
        "|2\tOak\n$1\\|Bend|OR|97301",
        "2|Oak\n$1\\|Bend|OR|97301",
    ),
    ("a,b,", "|a|b||", REJECTED),
    ("", "||||", REJECTED),
    ("12 Oak St", REJECTED, REJECTED),
    ("12 Oak St, Salem", REJECTED, REJECTED),
    ("USNS Rivera,FPO AA 34001", REJECTED, "|USNS Rivera|FPO|AA|34001"),
    (None, REJECTED, REJECTED),
]


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def split_addresses(spark, split_fn, addresses):
    df = spark.createDataFrame(
        [(address,) for address in addresses], "order_address string"
    )
    rows = split_fn(df).select("order_address", *ADDRESS_FIELDS).collect()
    return {
        row[0]: REJECTED if set(row[1:]) == {None} else "|".join(row[1:])
        for row in rows
    }


def check_payloads(spark, payloads):
    messages = [message(i, value=value) for i, value in enumerate(payloads)]
    return enrich.validate_messages(
        make_dataset(spark, "order_messages", messages)
    ).orderBy("message_id")


def test_positional_address_rule(spark):
    expected = {address: positional for address, positional, _ in ADDRESSES}
    assert split_addresses(spark, enrich.split_addresses, expected) == expected


def test_anchored_address_rule(spark):
    expected = {
        address: positional if anchored is SAME else anchored
        for address, positional, anchored in ADDRESSES
    }
    assert split_addresses(spark, enrich.split_addresses_anchored, expected) == expected


def test_very_long_addresses_are_split_without_truncation(spark):
    street = "Oak" + " " * 100_000 + "St" + " ring twice" * 10_000
    expected = {
        f"1 {street}, Salem, OR 97301": f"1|{street}|Salem|OR|97301",
        street: REJECTED,
    }
    assert split_addresses(spark, enrich.split_addresses, expected) == expected
    expected[", " * 100_000] = REJECTED
    assert split_addresses(spark, enrich.split_addresses_anchored, expected) == expected


def test_names_are_split_on_single_spaces(spark):
    expected = {
        "Mary Ann Lee": ("Mary", "Ann", True),
        "Ana  Diaz": ("Ana", "", True),
        " Ana": ("", "Ana", True),
        "Ana\tDiaz": (None, None, False),
        "": (None, None, False),
        None: (None, None, False),
    }
    names_df = spark.createDataFrame(
        [(name,) for name in expected], "customer_name string"
    )
    rows = collect_tuples(
        enrich.split_names(names_df), "customer_name", *NAME_FIELDS, "name_ok"
    )
    assert {row[0]: row[1:] for row in rows} == expected


def test_malformed_payloads_yield_null_fields(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    suffixes = (b"}", b"]", b",", b"]}", b",null", b',"a":1', b"\0", b"{}")
    payloads = [
        None,
        b" ",
        b"17",
        b"\xef\xbb\xbf" + payload(),
        b"[" + payload() + b"]",
        payload()[:-1],
        *(
            payload().replace(b"Ines", bad_utf8)
            for bad_utf8 in (b"\xed\xa0\x80", b"\xc0\xaf", b"\xf0\x9f")
        ),
        payload().replace(b"Ines ", b"Ines\t"),
        payload().replace(b"5.0", b"05.0"),
        *(payload() + suffix for suffix in suffixes),
        *(payload(cost_tax=tax) for tax in ("2.5", "", "NaN", True, [], float("inf"))),
        *(
            payload(order_items=items)
            for items in ("", {}, [1], [[]], [{"price": "1"}])
        ),
    ]
    rows = collect_tuples(
        check_payloads(spark, payloads), "reject_reason", "readable", *ORDER_FIELDS
    )
    assert rows == [("bad_json", False, *[None] * 9)] * len(payloads)


def test_json_formatting_and_unknown_fields_are_ignored(spark):
    fields = json.loads(payload(customer_name='Zoë "Z" \\ 🛒 \ufffd'))
    payloads = [
        json.dumps(fields).encode(),
        f"\n {json.dumps(fields, indent=2, sort_keys=True, ensure_ascii=False)}\r\n".encode(),
        json.dumps(
            {**fields, "Order_ID": 1, "_corrupt": "x", "_body": [], "_closed": 0}
        ).encode(),
    ]
    for row in check_payloads(spark, payloads).select(*ORDER_FIELDS).collect():
        assert row.asDict(recursive=True) == fields


def test_reject_reason_is_the_first_failed_check(spark):
    cases = [
        (payload(customer_name="Cher", order_address=None, cost_tax=None), "bad_name"),
        (payload(customer_name=MISSING), "bad_name"),
        (payload(order_address="12 Oak St", cost_tax=None), "bad_address"),
        (payload(cost_shipping=MISSING), "bad_cost"),
        (payload(order_items=None), "bad_cost"),
        (payload(order_items=[None]), "bad_cost"),
        (payload(order_items=cart("1", price=None)), "bad_cost"),
        (payload(order_id=None, customer_ip=MISSING, order_currency="JPY"), None),
        (payload(order_address="", order_items=[], cost_tax=-9), None),
    ]
    rows = check_payloads(spark, [value for value, _ in cases]).collect()
    assert [row.reject_reason for row in rows] == [reason for _, reason in cases]


def test_totals_are_rounded_to_cents_after_summing(spark):
    payloads = [
        payload(order_items=items) for items in ([], cart("1", "1", "1", price=0.004))
    ]
    assert [row.cost_total for row in check_payloads(spark, payloads).collect()] == [
        7.5,
        7.51,
    ]


def test_single_order_produces_stock_updates_and_payments(spark):
    orders_df = check_payloads(spark, [payload(order_items=cart("007", None, "007"))])
    assert json.loads(outputs.to_stock_updates(orders_df).first().value) == {
        "order_id": "00420",
        "item_list": ["007", None, "007"],
    }
    assert [
        json.loads(row.message) for row in outputs.to_item_updates(orders_df).collect()
    ] == [{"order_id": 420, "item_list": [item]} for item in (7, None, 7)]
    common_fields = ("Ines", "Varro", "192.0.2.7", 5.0 + 2.5 + 3 * 10.0)
    assert collect_tuples(outputs.to_payments(orders_df)) == [
        ("00420", ("12", "Oak St Suite 5", "Salem", "OR", "07301"), *common_fields)
    ]
    assert collect_tuples(outputs.to_stored_payments(orders_df)) == [
        (420, (12, "Oak St Suite 5", "Salem", "OR", 7301), *common_fields)
    ]


def test_only_integer_item_ids_are_zero_padded(spark):
    raw_item_ids = ["12", 12, 123456, 10**45, "x", None, -1, 1.5, True, [1]]
    messages_df = make_dataset(
        spark, "stock_messages", [stock_message(1, at(), raw_item_ids)]
    )
    assert extract_item_ids(messages_df).first().item_ids == [
        "12",
        "00012",
        "123456",
        str(10**45),
        "x",
    ]


def test_digits_to_long_accepts_only_ascii_digits(spark):
    expected = {"0" * 30 + "7": 7, str(2**63 - 1): 2**63 - 1}
    expected.update(
        dict.fromkeys([str(2**63), "", "-1", "+1", " 1", "1\n", "1.0", "１", None])
    )
    assert apply_to_texts(spark, digits_to_long, expected) == expected


def test_customer_time_requires_valid_timestamp_and_format(spark):
    expected = {"29/Feb/2024:23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    invalid_dates = [
        "29/Feb/2023",
        "5/Mar/2024",
        "05/mar/2024",
        "05/Mai/2024",
        "00/Mar/2024",
        "01/Jan/0000",
    ]
    expected.update(dict.fromkeys(f"{date_str}:10:00:00" for date_str in invalid_dates))
    invalid_times = ["24:00:00", "10:60:00", "10:00:60", "10:00:00 ", "10:00"]
    expected.update(
        dict.fromkeys(f"05/Mar/2024:{time_str}" for time_str in invalid_times)
    )
    assert apply_to_texts(spark, parse_customer_time, expected) == expected


def test_ipv4(spark):
    invalid = dict.fromkeys(
        ["1.2.3", "1.2.3.4.5", "1.2.3.256", "1.2.3.0004", "1.2.3.4\n", None]
    )
    expected_numbers = {"255.255.255.255": 2**32 - 1, "000.0.01.2": 258, **invalid}
    assert apply_to_texts(spark, ipv4_number, expected_numbers) == expected_numbers
    expected_networks = {"010.2.3.44": "010.2.3.0", **invalid}
    assert apply_to_texts(spark, ipv4_network, expected_networks) == expected_networks


# Synthetic, deliberately malformed suffixes that close the array wrapping a payload during parsing.
INJECTION_SUFFIXES = [
    ',null],"x":[1',
    ',{}],"x":[1',
    ',null],"_closed":true} any junk',
    ",{}]}",
]


def test_only_whitespace_may_follow_the_json_object(spark):
    rng = random.Random(0)
    tokens = [*" \n\t,,]]}[{:1", "null", "{}", '"x"', '"x":[', "/*", "\0"]
    fuzzed_suffixes = (
        "".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(3000)
    )
    payloads = [
        payload() + suffix.encode()
        for suffix in [*INJECTION_SUFFIXES, *fuzzed_suffixes]
    ]

    def get_expected_reject_reason(value):
        try:
            json.loads(value.decode())
        except ValueError:
            return "bad_json"

    assert [
        row.reject_reason for row in check_payloads(spark, payloads).collect()
    ] == list(map(get_expected_reject_reason, payloads))


def test_stock_updates_with_an_injected_suffix_are_skipped(spark):
    valid_row = stock_message(1, at(), ["a"])
    malformed_rows = [
        {**valid_row, "value": valid_row["value"] + suffix}
        for suffix in INJECTION_SUFFIXES
    ]
    assert (
        extract_item_ids(
            make_dataset(spark, "stock_messages", [valid_row, *malformed_rows])
        ).count()
        == 1
    )
