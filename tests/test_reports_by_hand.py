"""Test report boundary conditions on small synthetic datasets against hand-computed results."""

import hashlib
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.jobs import find_jobs
from orderloom.sources.datasets import SCHEMAS, dataset_path
from tests.comparison import assert_same_rows
from tests.samples import archived, at, cart, message, movement, payment, stock_message

JOBS = find_jobs()
JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)


def day(day_of_month):
    return date(2024, 7, day_of_month)


def usd(amount):
    return Decimal(str(amount))


def address(zip_code=7301, city="Salem", state="OR"):
    return {"order_zip_code": zip_code, "order_city": city, "order_state_code": state}


def sales(*events):
    return [
        stock_message(message_id, *event) for message_id, event in enumerate(events)
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **datasets):
        for name, rows in datasets.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), dataset_path(tmp_path, name)
            )
        assert_same_rows(JOBS[job_name](spark, str(tmp_path)).collect(), expected)

    return assert_job_output


def test_carts_break_ties_by_item_and_price_with_nulls_last(check):
    lines = [
        (1, None, "a", 1.0),
        (1, 2, None, 1.0),
        (1, 2, "b", None),
        (1, 2, "b", 3.0),
    ]
    lines += [(1, 2, "B", 9.0), (1, 1, "z", 1.0), (1, 1, "z", 1.0)]
    items = [("z", None, 1.0)] * 2 + [
        ("B", None, 9.0),
        ("b", "Bell", 3.0),
        ("b", "Bell", None),
    ]
    items += [(None, None, 1.0), ("a", None, 1.0)]
    check("assemble_carts", [(1, items, 7)], cart_lines=lines, products=[("b", "Bell")])


def test_orders_require_known_shopper_but_allow_missing_cart(check):
    placed_at = at(days=4, hours=14, minutes=7, seconds=9.9)
    check(
        "assemble_orders",
        [
            (
                1,
                "Cher",
                "05/Jul/2024:14:07:09",
                None,
                "007",
                "usd",
                "1 Oak\r, Bend, ",
                [],
                None,
                None,
            )
        ],
        checkouts=[(1, 5, "007", placed_at, "usd"), (2, None), (3, 6)],
        shoppers=[(5, "Cher", "1 Oak\r\nBend\n")],
        cart_lines=[(2, 1, "a", 1.0)],
        products=[],
    )


def test_price_periods_span_days_without_sales_and_break_ties_by_lowest_price(check):
    prices = [
        (0, 5.0),
        (0, 4.001),
        (3, 4.0),
        (3, -1.0),
        (4, 6.0),
        (5, 4.0),
        (6, 2e16),
        (7, 3e16),
    ]
    orders = [
        archived(n, at(days=d), order_items=cart("a", price=p))
        for n, (d, p) in enumerate(prices)
    ]
    periods = [
        (day(1), day(4), usd(4), 3, None),
        (day(5), day(5), usd(6), 1, usd(4)),
        (day(6), day(6), usd(4), 1, usd(6)),
        (day(7), day(7), None, 1, usd(4)),
        (day(8), day(8), None, 1, None),
    ]
    check(
        "item_price_history",
        [("a", "USD", *period) for period in periods],
        order_archive=orders,
    )


def test_cohorts_group_by_calendar_month_and_ignore_name_case(check):
    events = [
        (30, "Ann Lee"),
        (31, " ANN  LEE"),
        (32, "ann lee"),
        (0, "Bo Ek"),
        (31, "Cy"),
        (0, " "),
    ]
    orders = [
        archived(n, at(days=d), customer_name=name)
        for n, (d, name) in enumerate(events)
    ]
    expected = [
        (JULY, 0, 2, 2, 2, 1.0),
        (JULY, 1, 1, 2, 2, 0.5),
        (AUGUST, 0, 1, 1, 1, 1.0),
    ]
    check("customer_cohort_retention", expected, order_archive=orders)


def test_double_charges_are_flagged_within_600_seconds(check):
    orders = [
        archived(1),
        archived(
            2,
            at(seconds=600),
            order_items=cart("00002", "00001", price=1.0),
            order_id="420",
        ),
        archived(3, at(seconds=1200, microseconds=1)),
        archived(4, at(seconds=1200, microseconds=1)),
        archived(5, at(seconds=1), order_items=cart("00001", "00002", "00002")),
    ]
    expected = [(2, 1, "Ines Varro", 600.0, False), (4, 3, "Ines Varro", 0.0, True)]
    check("double_charge_suspects", expected, order_archive=orders)


def test_hourly_and_daily_velocity_windows_exclude_lower_bound(check):
    events = [(0, "A"), (1, "B"), (1, "B"), (1, None), (1, "B"), (1.5, "B"), (24, "C")]
    orders = [
        archived(n, at(hours=h), customer_name=name)
        for n, (h, name) in enumerate(events)
    ]
    counts = [(1, 1, False), *[(4, 2, False)] * 4, (5, 2, True), (1, 2, False)]
    expected = [(n, "192.0.2.7", *row) for n, row in enumerate(counts)]
    check(
        "ip_order_velocity",
        expected,
        order_archive=[*orders, archived(9, customer_ip="")],
    )


def test_city_is_corrected_within_edit_distance_of_two(check):
    expected = [
        (7301, "Salem", "OR", 1, "07301", "confirmed", "Salem", "OR"),
        (7301, "SALxx", "ZZ", 1, "07301", "corrected", "Salem", "OR"),
        (7301, "Saxxx", "OR", 1, "07301", "mismatch", None, None),
        (7301, None, "OR", 1, "07301", "mismatch", None, None),
        (99999, "Salem", "OR", 1, "99999", "unknown_zip", None, None),
        (100000, "Salem", "OR", 1, None, "no_zip", None, None),
    ]
    check(
        "payment_address_verification",
        expected,
        payment_history=[payment(order_address=address(*row[:3])) for row in expected],
        postal_codes=[
            ("07301", "Salem", "WA"),
            ("07301", "Salem", "OR"),
            ("99999", None, "OR"),
        ],
    )


def test_outliers_beyond_ten_deviations_are_flagged_even_on_overflow(check):
    totals = [
        -1e17,
        0.004,
        9.0,
        9.0,
        9.0,
        10.0,
        10.0,
        10.0,
        11.0,
        11.0,
        20.0,
        20.01,
        1e17,
        1e300,
    ]
    flagged = [
        (None, "not_positive"),
        (usd(0), "not_positive"),
        (usd(20.01), "too_high"),
    ]
    flagged += [(None, "too_high")] * 2
    check(
        "payment_total_outliers",
        [
            ("USD", 420, at(), total, usd(10), usd(1), reason)
            for total, reason in flagged
        ],
        payment_history=[payment(cost_total=total) for total in [*totals, None]],
    )


def test_masked_export_suppresses_zip_prefixes_with_fewer_than_five_customers(check):
    def make_expected_row(name, prefix):
        token = (
            hashlib.sha256(f"export|{name}|Varro".encode()).hexdigest()
            if name
            else None
        )
        return "USD", JULY, token, "192.0.2.0", prefix, 27.5

    customers = [(name, 7301) for name in "ABCDE"] + [
        (name, 97301) for name in [*"ABCDD", None]
    ]
    check(
        "payment_history_masked_export",
        [
            make_expected_row(name, "073" if zip_code == 7301 else None)
            for name, zip_code in customers
        ],
        payment_history=[
            payment(customer_first_name=n, order_address=address(z))
            for n, z in customers
        ],
    )


def test_audit_samples_25_lowest_hashes_per_stratum(check):
    sampled_ids = sorted(
        range(30), key=lambda n: hashlib.sha256(b"audit:%d" % n).hexdigest()
    )[:25]
    check(
        "payment_audit_sample",
        [(n, "USD", JULY, "00420", 27.5, 1.2) for n in sampled_ids]
        + [(30, "USD", AUGUST, "00420", 27.5, 1.0)],
        order_archive=[
            *map(archived, range(30)),
            archived(30, at(days=31)),
            archived(31, cost_tax=None),
        ],
    )


def test_corrected_fx_rate_is_forward_filled(check):
    rates = [(day(2), "EUR", 3.0, at(days=1)), (day(2), "EUR", 2.0, at(days=50))]
    check(
        "daily_revenue_in_usd",
        [
            ("EUR", day(1), 1, usd(27.5), None, None, None),
            ("EUR", day(2), 0, usd(0), 2.0, 0.0, 0.0),
            ("EUR", day(3), 2, usd(55), 2.0, 110.0, 110.0),
        ],
        payment_history=[
            payment(currency="EUR", written_at=at(days=n)) for n in (0, 2, 2)
        ],
        fx_rates=[*rates, (day(3), "EUR", 0.0, at(days=2))],
    )


def test_revenue_overflow_returns_null_not_zero(check):
    totals = [
        (0, 6e15),
        (0, 6e15),
        (0, 1.0),
        (1, 2e16),
        (1, -2e16),
        (1, 1.0),
        (2, 1e300),
        (2, 1.0),
    ]
    check(
        "daily_revenue_in_usd",
        [
            ("USD", day(1), 3, None, 1.0, 1.2e16, 1.2e16),
            ("USD", day(2), 3, usd(1), 1.0, 1.0, 1.2e16),
            ("USD", day(3), 2, None, 1.0, None, None),
        ],
        payment_history=[
            payment(written_at=at(days=n), cost_total=total) for n, total in totals
        ],
        fx_rates=[],
    )


def test_region_rollup_counts_distinct_customers_per_level(check):
    payments = [
        payment(),
        payment(order_address=address(city="Bend")),
        payment(cost_total=None),
    ]
    check(
        "revenue_by_region",
        [
            ("city", "USD", "OR", "Salem", 1, 1, usd(27.5)),
            ("city", "USD", "OR", "Bend", 1, 1, usd(27.5)),
            ("city", "USD", None, None, 1, 0, None),
            ("state", "USD", "OR", None, 2, 1, usd(55)),
            ("state", "USD", None, None, 1, 0, None),
            ("currency", "USD", None, None, 3, 1, None),
        ],
        payment_history=[
            *payments,
            payment(order_address=None, customer_last_name=None, cost_total=1e99),
        ],
    )


def test_top_customers_are_ranked_before_spend_is_downcast(check):
    payments = [
        ("A", "Z", 1.0),
        ("B", "Y", 1.0),
        ("C", "X", 6e15),
        ("C", "X", 6e15),
        ("D", "W", 1e99),
    ]
    payments += [("E", "V", -1e99), ("F", "U", 0.5), (None, "T", 9.0)]
    ranked = [
        ("D", "W", 1, None),
        ("C", "X", 2, None),
        ("B", "Y", 1, usd(1)),
        ("A", "Z", 1, usd(1)),
    ]
    ranked += [("F", "U", 1, usd(0.5))]
    check(
        "top_customers_by_state",
        [("USD", "OR", rank, *row) for rank, row in enumerate(ranked, 1)],
        payment_history=[
            payment(
                customer_first_name=first, customer_last_name=last, cost_total=total
            )
            for first, last, total in payments
        ],
    )


def test_same_order_id_with_different_item_order_is_a_collision(check):
    orders = [archived(1), archived(2, at(days=1)), archived(3, order_id="420")]
    orders += [
        archived(4, order_id=""),
        archived(5, order_id="", order_items=cart("00002", "00001")),
    ]
    expected = [
        ("00420", 2, 1, 1, "repeat", at(), at(days=1)),
        ("", 2, 2, 1, "collision", at(), at()),
    ]
    check("order_id_collisions", expected, order_archive=orders)


def test_integer_storage_loss_at_int64_boundary(check):
    ids = [None, "", "A1", str(2**63), str(2**63 - 1), "0", "00"]
    outcomes = [
        ("order_id", "absent", 2, 1, ""),
        ("order_id", "not_digits", 1, 1, "A1"),
        ("order_id", "overflow", 1, 1, "9223372036854775808"),
        ("order_id", "kept", 2, 2, "0"),
        ("order_id", "zeros_lost", 1, 1, "00"),
        ("order_building_number", "kept", 7, 1, "12"),
        ("order_zip_code", "zeros_lost", 7, 1, "07301"),
    ]
    orders = [archived(n, order_id=order_id) for n, order_id in enumerate(ids)]
    check(
        "integer_storage_loss",
        [("USD", *row) for row in outcomes],
        order_archive=orders,
    )


def test_address_rule_differences_are_classified_by_type(check):
    expected = [
        ("", "newly_rejected", [], 1),
        ("USNS Rivera,FPO AA 34001", "newly_accepted", [], 1),
        ("1 Oak, Salem, OR 97301-1234", "fields_differ", ["state_code", "zip_code"], 1),
    ]
    addresses = [row[0] for row in expected] + ["1 Oak, Salem, OR 97301", "1 Oak", None]
    orders = [
        archived(n, order_address=raw_address)
        for n, raw_address in enumerate(addresses)
    ]
    check("address_rule_differences", expected, order_archive=orders)


def test_each_message_delivery_has_exactly_one_outcome(check):
    faults = [
        {"value": b"{"},
        {"customer_name": "Cher", "cost_tax": None},
        {"order_address": "x"},
    ]
    faults += [{"cost_tax": None}, {"order_currency": "GBP"}, {"order_currency": None}]
    messages = [
        message(9),
        message(9),
        *(message(n, **fault) for n, fault in enumerate(faults)),
    ]
    expected = [(JULY, 8, 1, 1, 1, 1, 1, 2, 0, 1, 1, 4)]
    check("feed_conservation_audit", expected, order_messages=messages)


def test_unrouted_currency_report_suggests_currency_code(check):
    inputs = [
        (1, " usa "),
        (1, " usa "),
        (2, " usa "),
        (3, None),
        (4, "\teur"),
        (5, "USD"),
    ]
    check(
        "unrouted_currency_report",
        [
            (" usa ", "USD", 2, 4, usd(55), at(days=1), at(days=2)),
            (None, None, 1, 2, usd(27.5), at(days=3), at(days=3)),
            ("\teur", None, 1, 2, usd(27.5), at(days=4), at(days=4)),
        ],
        order_messages=[
            message(n, at(days=n), order_currency=currency) for n, currency in inputs
        ],
    )


def test_field_shares_include_empty_objects_in_denominator(check):
    payload = b'{"cost_tax": "1", "Extra": {"cost_tax": 1}}'
    inputs = [
        (1, payload),
        (1, payload),
        (2, b'{"cost_tax": null}'),
        (3, b"{}"),
        (4, b" {} "),
    ]
    inputs += [(5, b"[]"), (6, b'{},null],"x":[1')]
    check(
        "message_field_profile",
        [
            (JULY, "cost_tax", "string", 1, 0.25, True),
            (JULY, "cost_tax", "null", 1, 0.25, True),
            (JULY, "Extra", "object", 1, 0.25, False),
        ],
        order_messages=[
            message(message_id, value=value) for message_id, value in inputs
        ],
    )


def test_lag_of_exactly_one_hour_is_not_late(check):
    messages = [message(n, at(seconds=lag)) for n, lag in enumerate([0, 3600.9, 3601])]
    messages += [message(3, customer_time="01/Jul/2024:00:00:01")]
    messages += [message(4, customer_time="31/Jun/2024:00:00:00")]
    check(
        "customer_clock_lag",
        [(JULY, 5, 1, 1, 1, 0, 3601, 3601, 3601)],
        order_messages=messages,
    )


def test_reconciliation_ignores_leading_zeros_and_redeliveries(check):
    inputs = [(1, "001"), (1, "001"), (2, 2), (3, "3"), (4, "A4")]
    check(
        "stock_payment_reconciliation",
        [
            (1, 1, 1, "matched", at()),
            (2, 1, 2, "count_differs", at()),
            (3, 1, 0, "no_payment", at(days=1)),
            (4, 0, 1, "no_stock_update", at()),
        ],
        stock_messages=[
            stock_message(n, at(days=1), [], order_id) for n, order_id in inputs
        ],
        payment_history=[payment(order_id=order_id) for order_id in (1, 2, 2, 4, None)],
    )


def test_resent_stock_update_has_new_id_and_same_items(check):
    messages = sales(
        (at(days=1), ["00001", "00002"]), (at(), [1, 2]), (at(), ["00001"])
    )
    check(
        "resent_stock_updates",
        [(0, at(days=1), 1, 2, 1, at())],
        stock_messages=messages * 2,
    )


def test_fifo_lot_is_split_across_months(check):
    lots = [(3, 2.0), (-5, 9.0), (1, None), (1, 0.504)]
    movements = [
        movement(n, "a", at(days=99), "delivery", *lot) for n, lot in enumerate(lots)
    ]
    movements += [
        movement(8, "b", at(), "delivery", 1, 1e16),
        movement(9, "b", at(), "delivery", 9, 1.0),
    ]
    check(
        "fifo_cost_of_goods",
        [
            ("a", JULY, 2, 0, 0, usd(4)),
            ("a", AUGUST, 4, 1, 1, usd(2.5)),
            ("b", JULY, 1, 0, 0, None),
            ("b", AUGUST, 1, 0, 0, usd(1)),
            ("c", JULY, 1, 1, 0, usd(0)),
        ],
        stock_movements=movements,
        stock_messages=sales((at(), [*"aabc"]), (at(days=31), [*"aaaab"])),
    )


def test_weeks_start_on_monday_and_prior_week_counts_include_items_outside_top_n(check):
    first_week = [
        (JULY, "unknown", n, item, 1, 0.125, 0) for n, item in enumerate("abcd", 2)
    ]
    check(
        "weekly_top_items",
        [
            (JULY, "unknown", 1, "g", 2, 0.25, 0),
            *first_week,
            (day(8), "unknown", 1, "f", 1, 1.0, 1),
            (day(15), "unknown", 1, "g", 1, 1.0, 0),
            (day(15), "toys", 1, "t", 1, 1.0, 0),
        ],
        stock_messages=sales(
            (at(days=6.9), [*"abcdefgg"]), (at(days=7), ["f"]), (at(days=14), [*"gt"])
        ),
        products=[("t", "Top", "toys"), ("a", "Awl", None)],
    )


# Item "a" starts at 2, sells out on days 1 and 5, and has two counts at the time of its day 3 sale.
STOCK_DATASETS = {
    "stock_movements": [
        movement(1, "a", at(), "count", 2),
        movement(3, "a", at(days=3), "count", 4),
        movement(2, "a", at(days=3), "count", 50),
        movement(4, "a", at(days=3), "delivery", 9),
        movement(5, "a", at(days=4), "delivery", -3),
        movement(6, "a", at(days=4), "count", None),
    ],
    "stock_messages": sales(
        *((at(days=n), ["a"]) for n in (1, 1, 2, 3, 5)), (at(days=-23), ["b"])
    ),
}


def test_stock_count_overrides_sales_and_deliveries_at_same_timestamp(check):
    check(
        "stock_on_hand",
        [("a", at(days=3), 4, -3, 1, 0), ("b", None, None, 0, 1, -1)],
        **STOCK_DATASETS,
    )


def test_zero_stock_level_is_a_stockout(check):
    periods = [("a", at(days=1), at(days=3), -1, 3), ("a", at(days=5), None, 0, 1)]
    check(
        "stockout_periods",
        [*periods, ("b", at(days=-23), None, -1, 1)],
        **STOCK_DATASETS,
    )


def test_shrinkage_includes_changes_at_same_timestamp_in_expected_stock(check):
    check("stocktake_shrinkage", [("a", at(days=3), 7, 4, 3)], **STOCK_DATASETS)


def test_reorder_suggestions_round_up_and_use_28_day_lookback(check):
    check(
        "reorder_suggestions",
        [("a", 0, 5, 0.0, 3), ("b", -1, 0, None, 1)],
        **STOCK_DATASETS,
    )


def test_leftover_cents_are_allocated_by_largest_remainder(check):
    def make_order(message_id, prices, charges):
        items = [item for price in prices for item in cart("a", price=price)]
        return message(
            message_id, order_items=items, cost_shipping=charges, cost_tax=0.0
        )

    messages = [
        make_order(1, [1.0] * 3, 1.0),
        make_order(2, [1.0, -2.0], -0.1),
        make_order(3, [0.0] * 2, 0.03),
    ]
    allocations = [
        (1, 0, 1, 0.34),
        (1, 1, 1, 0.33),
        (1, 2, 1, 0.33),
        (2, 0, 1, -0.03),
        (2, 1, -2, -0.07),
    ]
    allocations += [(3, 0, 0, 0.02), (3, 1, 0, 0.01)]
    expected = [
        (
            message_id,
            pos,
            JULY,
            "USD",
            "a",
            "tools",
            usd(price),
            usd(share),
            usd(price) + usd(share),
        )
        for message_id, pos, price, share in allocations
    ]
    expected += [(4, 0, JULY, "USD", None, None, usd(0), usd(5), usd(5))]
    expected += [(5, 0, JULY, "USD", "a", "tools", None, None, None)]
    messages = [*messages * 2, make_order(4, [], 5.0), make_order(5, [1e300], 0.0)]
    check(
        "sales_line_facts",
        expected,
        order_messages=messages,
        products=[("a", "Awl", "tools")],
    )
