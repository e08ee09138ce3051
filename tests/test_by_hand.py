"""Check one report per category against hand-calculated values on a small synthetic dataset."""

from datetime import date

import pytest

from saleslake.catalog import discover_jobs
from tests.comparing import assert_same_rows
from tests.made_up import RUN_TIMESTAMPS, write_extract


def make_order(
    name: str,
    customer: str,
    order_date: str,
    delivery_date: str,
    *lines: tuple,
    run: int = 1,
) -> dict:
    return {
        "name": name,
        "customer": customer,
        "transaction_date": date.fromisoformat(f"2025-{order_date}"),
        "delivery_date": date.fromisoformat(f"2025-{delivery_date}"),
        "items": [
            {
                "item_code": item_code,
                "qty": qty,
                "delivered_qty": delivered_qty,
                "rate": rate,
                "amount": qty * rate,
            }
            for item_code, qty, delivered_qty, rate in lines
        ],
        "creationdate": RUN_TIMESTAMPS[run],
    }


def invoice(
    name: str,
    customer: str,
    due_date: date | None,
    line_amounts: list,
    payments: list,
    outstanding: float,
):
    return {
        "name": name,
        "customer": customer,
        "due_date": due_date,
        "items": [{"amount": amount} for amount in line_amounts],
        "payments": [{"payment_amount": amount} for amount in payments],
        "outstanding_amount": outstanding,
    }


def quotation(
    name: str,
    transaction_date: date | None,
    valid_till: date | None,
    net_total: float | None,
) -> dict:
    return {
        "name": name,
        "transaction_date": transaction_date,
        "valid_till": valid_till,
        "net_total": net_total,
    }


EXTRACTS = {
    "customer_masters": [{"name": "C1", "customer_name": "Ada"}],
    "item_masters": [{"item_code": "B", "item_name": "Bolt"}, {"item_code": "N"}],
    "sales_orders": [
        make_order("S1", "Ada", "06-02", "06-12", ("B", 99, 0, 9), run=0),
        make_order(
            "S1",
            " ADA ",
            "06-02",
            "06-12",
            ("B", 10, 4, 2),
            (" N", 3, 0, 5),
            ("B", 1, 2, 7),
        ),
        make_order("S2", "Ada", "05-20", "05-18", ("B", 2, 1, 100)),
        make_order("S3", "Stranger", "06-10", "06-16", ("B", 5, 0, 1)),
    ],
    "sales_invoices": [
        invoice("N1", "Ada ", date(2025, 5, 21), [100, 50], [20, 60], 70),
        invoice("N2", "Ada", date(2025, 5, 20), [-30], [], 0),
        invoice("N3", "ada", None, [], [], -5),
    ],
    "quotations": [
        quotation("Q1", date(2025, 6, 1), date(2025, 6, 19), 10),
        quotation("Q2", date(2025, 6, 1), date(2025, 6, 27), 20),
        quotation("Q3", date(2025, 6, 2), None, None),
        quotation("Q4", None, date(2025, 6, 21), 1000),
    ],
}

# Expected values assume a report date of 20 June 2025.
EXPECTED = {
    "order_mtd_kpis": [(10 * 2 + 3 * 5.0, 1, 17.5)],
    "backlog_kpis": [(6 * 2 + 3 * 5 + 100.0, 2, (10 + 10 - 2) / 3, 10.0, 1, 2)],
    "delivery_kpis": [(1, 2, (10 + 10 - 2 + 6) / 4)],
    "invoice_kpis": [(120.0, 60.0, 65.0, 50.0, 2, 40.0, 30.5, 1, False, False)],
    "receivables_aging": [("0-30", 1, 70.0), ("31-60", 1, 0.0), ("Unknown", 1, -5.0)],
    "quotation_kpis": [(30.0, 3, 2, 1, 10.0, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(spark, tmp_path, name):
    for extract, rows in EXTRACTS.items():
        write_extract(
            tmp_path,
            extract,
            [{"creationdate": RUN_TIMESTAMPS[1]} | row for row in rows],
        )
    assert_same_rows(discover_jobs()[name](spark, str(tmp_path)), EXPECTED[name])
