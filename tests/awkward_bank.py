"""A small synthetic bank dataset for tests, covering the edge cases that the schemas allow.

One hot customer key accounts for a third of each table. Timestamps lie on a coarse grid, with microsecond or
millisecond jitter, so many rows tie or fall exactly on a window boundary. Some messages are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from duewatch.functions.times import to_micros, to_millis
from duewatch.plans.feature_store.views import NIGHTLY_VIEW, TRANSACTION_VIEW
from tests.support import day

CUSTOMERS = [f"c{index}" for index in range(1, 11)]
MERCHANT_CATEGORY_CODES = [
    "5812",
    "5812",
    "5691",
    "6011",
    "6051",
    "6012",
    "7801",
    "4900",
    "4900",
    "0000",
    " 5812",
    "",
    None,
]
FEATURES = [
    "failed_autodebits_count_7d",
    "salary_delay_days",
    "atm_withdrawals_count_7d",
]


class BankDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def customer(self) -> str:
        return (
            "c1"
            if self.random.random() < 1 / 3
            else self.pick(*CUSTOMERS[1:-1], "stranger", "")
        )

    def time(self, first_day: int = -3, last_day: int = 95) -> datetime:
        jitter_us = self.pick(
            0, 0, 0, 0, 1, -1, 999, 1000, -1000, 30_000_000, -60_000_000, 43_200_000_000
        )
        day_offset = self.random.randint(first_day, last_day)
        return day(
            self.pick(day_offset, day_offset - (day_offset - 74) % 7),
            microseconds=jitter_us,
        )

    def amount(self) -> Decimal:
        return (
            Decimal(
                self.pick(
                    0,
                    1,
                    -505,
                    999_999_999_999_999,
                    *[self.random.randint(1, 90_000)] * 16,
                )
            )
            / 100
        )

    def offsets(self, count: int) -> list[int]:
        return sorted(self.random.sample(range(3 * count), count))

    def transaction(self, index: int, timestamp: datetime) -> dict:
        customer_id = self.customer()
        mcc = self.pick(*MERCHANT_CATEGORY_CODES)
        return {
            "txn_id": f"{self.pick('t', 'T', 'é')}{index}",
            "customer_id": self.maybe(customer_id),
            "account_id": self.maybe(
                f"{self.pick(customer_id, customer_id, customer_id, 'c2')}-{self.pick(0, 0, 1)}"
            ),
            "txn_type": self.pick(
                "Card", "Card", "ATM", "auto_debit", "auto_debit", "atm"
            ),
            "amount": self.amount(),
            "currency": self.maybe("INR"),
            "merchant_id": self.maybe(self.pick("m1", "m1", "m2", f"m-{customer_id}")),
            "merchant_category_code": mcc,
            "direction": (
                "credit"
                if mcc == "0000"
                else self.pick("debit", "debit", "debit", "debit", "DEBIT")
            ),
            "status": self.maybe(
                self.pick("success", "success", "success", "failed", "Success")
            ),
            "description": self.pick(
                None, 'a "quoted"\\ line\n\t\x1f ₹ 🙂', "{braces}}"
            ),
            "txn_timestamp": timestamp,
            "created_at": self.maybe(
                timestamp
                + timedelta(microseconds=self.pick(*[0, 60_000_000] * 6, 60_000_001))
            ),
        }

    def transactions(self) -> list[dict]:
        rows = [self.transaction(index, self.time()) for index in range(700)]
        hot_key_row = {
            **rows[0],
            "customer_id": "c1",
            "account_id": "c1-0",
            "txn_type": "auto_debit",
            "status": "failed",
        }
        return rows + [
            {**row, "txn_id": f"copy{index}"}
            for index, row in enumerate([hot_key_row] * 60 + rows[1:20])
        ]

    def message_text(self, row: dict) -> str | None:
        timestamp = row["txn_timestamp"]
        epoch_seconds = f"{Decimal(to_micros(timestamp)) / 1_000_000:.6f}999"
        iso_ist = timestamp.astimezone(
            timezone(timedelta(hours=5, minutes=30))
        ).isoformat()
        fields = {
            name: json.dumps(value)
            for name, value in row.items()
            if not isinstance(value, Decimal | datetime)
        }
        fields["amount"] = self.pick(
            *[str(row["amount"])] * 12, f'"{row["amount"]}"', "12.345", '"n/a"', "null"
        )
        fields["txn_timestamp"] = self.pick(
            *[epoch_seconds] * 12,
            f'"{iso_ist}"',
            f'"{iso_ist}"',
            '"2024-03-01T00:00:00"',
        )
        payload = (
            "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"
        )
        return self.pick(
            *[payload] * 60, payload[:-1], payload + " x", f"[{payload}]", None, "  "
        )

    def messages(self, transactions: list[dict]) -> list[dict]:
        rows = transactions[:30] + [
            self.transaction(1000 + index % 150, self.time(60, 90))
            for index in range(300)
        ]
        rows += [
            {**row, "amount": self.amount()} for row in self.random.sample(rows, 40)
        ]
        rows.sort(
            key=lambda row: row["txn_timestamp"]
            + timedelta(days=self.pick(0, 0, 0, 0, 3, 12, 40))
        )
        return [
            {
                "log_offset": offset,
                "msg_key": row["customer_id"],
                "msg_value": self.message_text(row),
                "received_at": day(60, hours=offset),
            }
            for offset, row in zip(self.offsets(len(rows)), rows, strict=True)
        ]

    def customers(self) -> list[dict]:
        holdings = [
            '{"loan":1,"all":2}',
            '{"loan":0,"card":0.5,"x":"1"}',
            "[]",
            "{}",
            '{"loan":1',
            None,
        ]
        return [
            {
                "customer_id": customer_id,
                "name": f"Name of {customer_id}",
                "region": self.pick("north", "North", "unknown", None),
                "product_holdings": holdings[index % len(holdings)],
                "credit_bureau_score": self.pick(None, -1, 550, 780),
                "expected_salary_day": [20, None, 0, 1, 15, 30, 31, 99, 12, 5][index],
                "preferred_channel": self.pick("sms", "call", None),
            }
            for index, customer_id in enumerate(CUSTOMERS)
        ]

    def account(self, customer_id: str, index: int) -> dict:
        return {
            "account_id": f"{customer_id}-{index}",
            "customer_id": self.maybe(customer_id),
            "account_type": self.pick("savings", "savings", "savings", "Savings"),
            "balance": self.maybe(self.amount()),
            "currency": self.pick("INR", "USD", None),
            "updated_at": self.maybe(self.time()),
        }

    def account_updates(self) -> list[dict]:
        rows = [
            {**self.account(self.customer(), self.pick(0, 1)), "log_offset": offset}
            for offset in self.offsets(350)
        ]
        rows[5]["account_id"], rows[6]["customer_id"] = None, "c3"
        return rows + [rows[0]] * 40 + rows[:20]

    def instants(self, count: int) -> list[tuple[str, datetime]]:
        return sorted({(self.customer(), self.time()) for _ in range(count)})

    def feature_history(self) -> list[dict]:
        rows = []
        for customer_id, timestamp in self.instants(300):
            views = self.pick(
                [TRANSACTION_VIEW],
                [TRANSACTION_VIEW],
                [NIGHTLY_VIEW],
                [TRANSACTION_VIEW, NIGHTLY_VIEW],
                [],
            )
            values = {
                name: self.pick(None, 0, 0, 1, 3, 4, 10, -1)
                for view in views
                for name in view.features
            }
            rows.append(
                {"customer_id": customer_id, "feature_timestamp": timestamp, **values}
            )
        return rows

    def probability(self) -> Decimal | None:
        return self.maybe(
            Decimal(
                self.pick(0, 4999, 5000, 7000, 10_000, self.random.randint(0, 9999))
            )
            / 10_000
        )

    def factors(self) -> str | None:
        items = [
            {
                "feature": self.maybe(self.pick(*FEATURES)),
                "value": self.pick(0, 0.25, -0.25, 2, "1"),
            }
            for _ in "abc"
        ]
        return self.pick(
            json.dumps(items),
            json.dumps([7, *items]),
            json.dumps(items[0]),
            json.dumps(items)[:-1],
            None,
        )

    def scores(self) -> list[dict]:
        return [
            {
                "customer_id": customer_id,
                "score_timestamp": timestamp,
                "risk_probability": self.probability(),
                "risk_tier": self.pick(
                    "stable", "watch", "critical", "critical", "CRITICAL", None
                ),
                "top_shap_factors": self.factors(),
                "model_version": self.pick("one", "two", None),
            }
            for customer_id, timestamp in self.instants(350)
        ]

    def interventions(self) -> list[dict]:
        return [
            {
                "intervention_id": f"i{index}",
                "customer_id": self.maybe(self.customer()),
                "risk_score_at_trigger": self.probability(),
                "intervention_type": self.maybe(
                    self.pick("reminder", "reminder", "reminder", "it's a pause")
                ),
                "channel": self.pick("sms", "sms", "sms", "SMS", None),
                "status": self.pick("sent", "failed", None),
                "outcome": self.pick("recovered", "defaulted", "no_response", None),
                "triggered_at": self.maybe(timestamp),
                "resolved_at": self.maybe(
                    timestamp + timedelta(hours=self.pick(-1, 0, 5, 24, 168))
                ),
            }
            for index, timestamp in enumerate(self.time() for _ in range(70))
        ]

    def image(self, record_id: int, event_time: datetime) -> dict:
        email = f"user{self.pick(record_id, record_id, record_id + 1)}@bank.example"
        created_at = event_time - timedelta(seconds=self.pick(0, 0, 5, 30, 35, 90))
        return {
            "id": record_id,
            "name": self.maybe(f"Name {record_id}"),
            "email": self.pick(email, email, f" {email.upper()} ", "", None),
            "created_at": self.pick(
                *[created_at.isoformat().replace("+00:00", "Z")] * 8, None, "soon"
            ),
            "updated_at": event_time.isoformat().replace("+00:00", "Z"),
        }

    def change_log(self) -> list[dict]:
        payloads, latest_images = [], {}
        for index in range(260):
            event_time = day(60, seconds=5 * index)
            record_id = self.pick(7, index // 6, index // 6 + 1)
            op = self.pick("c", "c", "u", "u", "u", "d", "r", "m")
            after = self.image(record_id, event_time)
            before = self.maybe(
                latest_images.get(record_id) or self.image(record_id, event_time)
            )
            source = {"lsn": self.maybe(index // 4)}
            envelope = {
                "before": before,
                "after": after,
                "source": source,
                "op": op,
                "ts_ms": self.maybe(to_millis(event_time)),
            }
            latest_images[record_id], payload = after, json.dumps(envelope)
            payloads.append(self.pick(*[payload] * 20, payload[:-1], None))
            if self.random.random() < 0.2:
                payloads.append(
                    self.pick(self.pick(*payloads), self.pick(*payloads[-4:]))
                )
        return [
            {
                "log_offset": offset,
                "msg_value": payload,
                "received_at": day(60, seconds=2 * offset - self.pick(0, 0, 600)),
            }
            for offset, payload in zip(
                self.offsets(len(payloads)), payloads, strict=True
            )
        ]

    def outbox(self) -> list[dict]:
        rows = []
        for index in range(120):
            record_id = self.pick(
                7, self.random.randint(0, 30), self.random.randint(0, 30)
            )
            payload = json.dumps(self.image(record_id, day(60)))
            rows.append(
                {
                    "id": f"{self.pick('e', 'E')}{index}",
                    "aggregatetype": self.pick(
                        *["Customer"] * 8, "customer", "Odd type/100% =x ", ""
                    ),
                    "aggregateid": str(record_id),
                    "type": self.pick(
                        "CustomerCreated", "CustomerUpdated", "CustomerUpdated", "Other"
                    ),
                    "payload": self.pick(
                        *[payload] * 6,
                        payload[:-1],
                        f"[{payload}]",
                        f'{{"inner":{payload}}}',
                    ),
                    "created_at": self.maybe(day(self.pick(60, 61))),
                }
            )
        return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = BankDataGenerator(seed)
    transactions = generator.transactions()
    merchant_risks = [
        ("5812", "0.10", "low"),
        ("6011", "0.55", "high"),
        ("6051", "0.90", "high"),
        ("7801", "0.92", "critical"),
    ]
    raw_scores = [
        "0.7",
        " 0.705 ",
        "70e-2",
        "1",
        "1.004",
        "-0.10",
        "0,45",
        "n/a",
        "",
        None,
    ]
    return {
        "bank_transactions": transactions,
        "txn_messages": generator.messages(transactions),
        "bank_customers": generator.customers(),
        "bank_accounts": [
            generator.account(customer_id, index)
            for customer_id in CUSTOMERS[:7] + ["x"]
            for index in (0, 1)
        ],
        "account_updates": generator.account_updates(),
        "merchant_risk_scores": [
            {
                "mcc": mcc,
                "category_name": "listed",
                "risk_score": Decimal(score),
                "risk_category": category,
            }
            for mcc, score, category in merchant_risks
        ],
        "merchant_risk_updates": [
            {
                "update_seq": update_seq,
                "mcc": generator.pick(*MERCHANT_CATEGORY_CODES),
                "category_name": generator.maybe("updated"),
                "risk_score": generator.pick(*raw_scores),
                "risk_category": generator.maybe(
                    generator.pick("critical", "Critical", "low")
                ),
                "received_at": generator.time(),
            }
            for update_seq in generator.offsets(90)
        ],
        "customer_features_offline": generator.feature_history(),
        "risk_scores": generator.scores(),
        "interventions": generator.interventions(),
        "customer_cdc_messages": generator.change_log(),
        "outbox": generator.outbox(),
        "documents": [
            {"text": text}
            for text in ["Café a_b, 42!", "CAFÉ\nİstanbul 5K It", "", None] * 2
        ],
    }
