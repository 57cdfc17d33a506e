"""Tests for message wire formats. All messages are synthetic, and many are deliberately malformed."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from duewatch.plans.accounts.balances import BALANCE_MESSAGES, account_running_balance
from duewatch.plans.signups.changes import (
    CdcTableSchema,
    cdc_changelog_rows,
    cdc_current_customers,
)
from duewatch.plans.transactions import messages
from duewatch.sources.store import Store
from duewatch.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    day,
    make_message,
    collect_sorted_rows,
    make_txn,
    write_tables,
)


def text(amount='"1"', time="1704067200", customer='"c1"'):
    return f'{{"customer_id":{customer},"amount":{amount},"txn_timestamp":{time}}}'


def run_message_validation(spark, tmp_path, payloads, column):
    data_dir = write_tables(
        tmp_path,
        txn_messages=[
            make_message(offset, value) for offset, value in enumerate(payloads)
        ],
    )
    validated_df = messages.validate_messages(
        read_table(spark, data_dir, "txn_messages")
    )
    return [
        value for _, value in collect_sorted_rows(validated_df, "log_offset", column)
    ]


def test_parses_amounts(spark, tmp_path):
    expected = {
        "10": "10.00",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "1234567890123.455": "1234567890123.46",
        "9999999999999.994": "9999999999999.99",
        "9999999999999.995": None,
        "1.5e2": "150.00",
        '" 7.25 "': "7.25",
        '"1,000"': None,
        '"NaN"': None,
        '""': None,
        "true": None,
        "[1]": None,
        "1e999": None,
    }
    actual = run_message_validation(
        spark, tmp_path, [text(amount=amount) for amount in expected], "amount"
    )
    assert actual == [value and Decimal(value) for value in expected.values()]


def test_parses_timestamps(spark, tmp_path):
    expected = {
        "1704067200": day(0),
        "1704067200.000000999": day(0),
        "1704067200.999999999": day(0, microseconds=999_999),
        "1.7040672e9": day(0),
        "1.704067200999999999e9": day(0, microseconds=999_999),
        '"2024-01-01T05:30:00.1234569+05:30"': day(0, microseconds=123_456),
        '"2023-12-31T19:00:00-0500"': day(0),
        '"2024-01-01T01:00+01"': day(0),
        '"2024-01-01T00:00:00"': None,
        '"2024-02-30T00:00:00Z"': None,
        '"1704067200"': None,
        "1e18": None,
        "true": None,
    }
    assert run_message_validation(
        spark, tmp_path, [text(time=time) for time in expected], "txn_timestamp"
    ) == list(expected.values())


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark, tmp_path):
    numbers = ["12345678901234567890.10", "5411.50", "-0", "1E+400", '{"n":[1.50]}']
    strings = [r'"7 \" 8: 9 \\"', '"1.50"']
    actual = run_message_validation(
        spark,
        tmp_path,
        [text(customer=value) for value in numbers + strings],
        "customer_id",
    )
    assert actual == [*numbers, *map(json.loads, strings)]


def test_assigns_rejection_reasons(spark, tmp_path):
    expected = {
        None: "empty",
        "   ": "empty",
        "\t": "malformed",
        "null": "malformed",
        text()[:-1]: "malformed",
        text() + text(): "malformed",
        text() + "," + text(): "malformed",
        text() + "]": "malformed",
        text() + ',{"_end_of_text":true}] junk': "malformed",
        **{
            text(amount=number): "malformed"
            for number in ("01", "1.", "-", "1e", "1 2", '1,2:"x"')
        },
        f"[{text()}]": "malformed",
        text().replace('"', "'"): "malformed",
        text(amount="NaN"): "malformed",
        "{}": "no_customer",
        text(customer="null", amount="null"): "no_customer",
        text().replace("customer_id", "Customer_ID"): "no_customer",
        f'{{"inner":{text()}}}': "no_customer",
        text(amount="null", time="null"): "bad_amount",
        text(time='"soon"'): "bad_timestamp",
        f" {text(amount='-1', customer='7')}\n": None,
    }
    assert run_message_validation(spark, tmp_path, expected, "reason") == list(
        expected.values()
    )


def test_encoding_is_exact_and_round_trips(spark, tmp_path):
    rows = [
        make_txn(
            "t1", day(0, microseconds=1), "-0.50", description='"\\\n\x1f\x7f é🙂 }'
        ),
        make_txn("t2", day(-19723), "0.00", customer_id=""),
        make_txn("t3", day(-19723, microseconds=-1), "9999999999999.99", code=None),
    ]
    data_dir = write_tables(tmp_path, bank_transactions=rows)
    encoded_df = messages.txn_encode_messages(spark, data_dir)
    first, second, third = [
        value for _, value in collect_sorted_rows(encoded_df, "txn_id", "msg_value")
    ]
    assert first == (
        '{"txn_id":"t1","customer_id":"c1","account_id":"a1","txn_type":"Card","amount":-0.50,"currency":null,'
        '"merchant_id":null,"merchant_category_code":"5411","merchant_name":null,"direction":"debit",'
        '"status":"success","channel":null,"description":"\\"\\\\\\n\\u001F\x7f é🙂 }",'
        '"txn_timestamp":1704067200.000001000}'
    )
    assert second.endswith(":0.000000000}") and third.endswith(":-0.000001000}")

    messages_df = encoded_df.withColumns(
        {"log_offset": F.lit(0), "received_at": F.lit(None)}
    )
    decoded_df = messages.filter_valid_messages(
        messages.validate_messages(messages_df, messages.TEXT_FIELDS)
    ).select(*messages.PAYLOAD_FIELDS)
    assert_same_rows(
        decoded_df, read_table(spark, data_dir, "bank_transactions").drop("created_at")
    )


def test_quarantined_messages_can_be_repaired_and_replayed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        txn_messages=[make_message(1, text(amount='"1,5"')), make_message(2, text())],
    )
    store = Store(spark, f"{tmp_path}/store")
    messages.txn_rejects(spark, data_dir, store_dir=store.path)
    repaired_df = messages.read_quarantined_messages(store).withColumn(
        "msg_value", F.regexp_replace("msg_value", "1,5", "1.5")
    )
    decoded_df = messages.filter_valid_messages(messages.validate_messages(repaired_df))
    assert collect_sorted_rows(decoded_df, "log_offset", "amount") == [
        (1, Decimal("1.5"))
    ]


def test_balance_messages_are_keyed_by_account_owner(spark, tmp_path):
    account = {
        "account_id": "a1",
        "customer_id": "owner",
        "account_type": "savings",
        "balance": Decimal(25),
    }
    data_dir = write_tables(
        tmp_path, bank_accounts=[account], bank_transactions=[make_txn("t1", day(0))]
    )
    account_running_balance(spark, data_dir, store_dir=f"{tmp_path}/store")
    ((topic, key, value),) = collect_sorted_rows(
        Store(spark, f"{tmp_path}/store").read(BALANCE_MESSAGES)
    )
    assert (topic, key) == ("account_updates", "owner")
    assert json.loads(value) == {
        **account,
        "balance": 15,
        "currency": None,
        "updated_at": 1704067200,
    }


def test_cdc_supports_custom_schema_and_composite_key(spark, tmp_path):
    table_schema = CdcTableSchema(
        "branch string, number int, balance decimal(9,2), frozen boolean",
        key=("branch", "number"),
    )
    opened_account = {"branch": "x", "number": 1, "balance": 1.5, "frozen": False}
    frozen_account = {**opened_account, "balance": "lots", "frozen": True}
    changes = [
        {"op": "c", "after": opened_account},
        {"op": "u", "before": opened_account, "after": frozen_account},
        {"op": "c", "after": {"branch": "x"}},
        {"op": "c", "before": "ignored", "after": {"branch": "y", "number": 1}},
    ]
    cdc_messages = [
        make_message(lsn, json.dumps({**change, "source": {"lsn": lsn}}))
        for lsn, change in enumerate(changes)
    ]
    data_dir = write_tables(tmp_path, customer_cdc_messages=cdc_messages)
    assert collect_sorted_rows(
        cdc_changelog_rows(spark, data_dir, row=table_schema),
        "lsn",
        "weight",
        "balance",
    ) == [
        (0, 1, Decimal("1.5")),
        (1, -1, Decimal("1.5")),
        (1, 1, None),
        (3, 1, None),
    ]
    assert collect_sorted_rows(
        cdc_current_customers(spark, data_dir, row=table_schema)
    ) == [
        ("x", 1, None, True, 1),
        ("y", 1, None, None, 3),
    ]
