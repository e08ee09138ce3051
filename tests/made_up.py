"""Synthetic test extracts, including deliberately corrupted JSON.

``write_edge_case_extracts`` samples every value from a small pool of edge cases, so that nulls,
ties, padded and duplicate names, boundary dates and dangling references occur in every combination.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from saleslake.plans.periods import REPORT_DATE
from saleslake.sources.schemas import DOCTYPES, DOCUMENT_SCHEMAS, EXTRACT_SCHEMAS

RUN_TIMESTAMPS = [
    datetime(2025, 2, 10, 2, 0, 0),
    datetime(2025, 3, 30, 2, 30, 0),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1, 0, 0, 0),
    datetime(2025, 5, 21, 9, 0, 0, 250000),
    datetime(2025, 5, 21, 9, 0, 0, 500000),
    datetime(2025, 6, 19, 2, 0, 0),
]

CUSTOMER_NAMES = [
    *("Acme", " acme ", "ACME", "Acme\t", "N/A", "", "Unknown Customer"),
    *(
        "Émile & Co",
        "ÉMILE & CO",
        'O\'Hara, "Jr"',
        "商行",
        "\U0001f600 Shop",
        "～ Shop",
    ),
    *(f"Shop {number}" for number in range(14)),
]
ITEM_CODES = ["I-1", " I-1", "i-1", "", *(f"I-{number}" for number in range(2, 22))]
ITEM_NAMES = [
    *("Bolt", "bolt", " Bolt ", "", "Unknown Item", 'Pipe 3/4", matt', "Two\nlines"),
    *(f"Part {number}" for number in range(16)),
]
ORDER_IDS = ["SO_1%", " SO-1", "so-1", *(f"SO-{number}" for number in range(110))]
INVOICE_IDS = ["INV-1 ", *(f"INV-{number}" for number in range(70))]
QUOTATION_IDS = ["q_1", "SO-1", "N/A", *(f"Q-{number}" for number in range(50))]
DAY_OFFSETS = [-150, -112, -111, -91, -90, -81, -80, -61, -60, -31, -30, -27, -20, -19]
DAY_OFFSETS += [-1, 0, 1, 3, 4, 7, 8]

TEXT_POOLS = {
    "customer": [*CUSTOMER_NAMES, "Nobody"],
    "customer_name": CUSTOMER_NAMES,
    "company": [
        "North Ltd",
        " North Ltd ",
        "NORTH LTD",
        "north ltd",
        "South\t",
        "",
        "n/a",
    ],
    "item_code": [*ITEM_CODES, "I-404"],
    "item_name": ITEM_NAMES,
    "status": ["Draft", " Draft ", "draft", "Open", "Cancelled", ""],
    "quotation_item": [*QUOTATION_IDS, " Q-1 ", "Q-404", *[None] * 40],
    "sales_order": [*ORDER_IDS, "SO-404"],
}
DEFAULT_TEXT_POOL = ["a", "A", " a ", "", "N/A", "ü"]
QUANTITIES = [0.0, 0.5, 1.5, 2.0, 4.5, 7.5, 10.0, -2.0]
AMOUNTS = [0.0, 0.01, 0.1, 0.2, -0.3, 19.99, 100.0, 100.0, -100.0, 30_000_000.25]

# Synthetic malformed and edge-case JSON payloads.
CORRUPT_BODIES = [
    None,
    "",
    " ",
    "{}",
    "{ }",
    "[]",
    "null",
    "7",
    "<html>502</html>",
    "{'a': 1}",
]
CORRUPT_BODIES += [
    '[{"a": 1}]',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
]
EDGE_CASE_PAGES = [
    None,
    "",
    " ",
    "[]",
    "null",
    '{"error": 1}',
    "[1]",
    "[{}, null]",
    "[[{}]]",
]
EDGE_CASE_PAGES += ["[{}] x", '[{"a": 1}, {"a"', "[{'a': 1}]", '"[]"', '[{}, "x"]']
EDGE_CASE_PAGES += ["[{}]]", "[{}],[{}]", "[{}]"]


def write_extract(
    data_dir: Path, name: str, rows: list[dict], part: str | None = None
) -> str:
    """Write rows as the extract ``name``, or as one of its part files. Missing fields are null."""
    path = data_dir / f"{name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(EXTRACT_SCHEMAS[name])), path
    )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_empty_extracts(data_dir: Path) -> str:
    for name in EXTRACT_SCHEMAS:
        write_extract(data_dir, name, [])
    return str(data_dir)


def write_edge_case_extracts(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    customer_ids = [f"C-{number}" for number in range(45)]
    extracts = {
        "sales_orders": _versions(
            rng, "sales_orders", ORDER_IDS, presence=0.3, edits=0.5
        ),
        "sales_invoices": _versions(
            rng, "sales_invoices", INVOICE_IDS, presence=0.3, edits=0.5
        ),
        "quotations": _versions(
            rng, "quotations", QUOTATION_IDS, presence=0.3, edits=0.2
        ),
        "customer_masters": _versions(
            rng, "customer_masters", customer_ids, 0.7, edits=0.04
        ),
        "item_masters": _versions(
            rng, "item_masters", ITEM_CODES, presence=0.7, edits=0.04
        ),
        "dashboard_filters": [
            _generate_saved_filter(rng, filter_id) for filter_id in range(60)
        ],
        "source_documents": _generate_fetches(rng),
        "bronze_batches": _generate_pages(rng),
    }
    for name, rows in extracts.items():
        rng.shuffle(rows)
        write_extract(data_dir, name, rows)
    return str(data_dir)


def _generate_value(rng: random.Random, field_name: str, data_type: DataType) -> object:
    if isinstance(data_type, TimestampNTZType):
        return rng.choice(RUN_TIMESTAMPS) - timedelta(days=rng.randrange(40))
    if rng.random() < 0.1:
        return None
    if isinstance(data_type, ArrayType):
        return [
            _generate_value(rng, field_name, data_type.elementType)
            for _ in range(rng.choice([0, 1, 2, 3, 9]))
        ]
    if isinstance(data_type, StructType):
        return _generate_record(rng, data_type)
    if isinstance(data_type, DateType):
        return REPORT_DATE + timedelta(days=rng.choice(DAY_OFFSETS))
    if isinstance(data_type, IntegerType):
        return rng.choice([0, 1, 1, 2])
    if isinstance(data_type, DoubleType):
        return rng.choice(QUANTITIES if field_name.endswith("qty") else AMOUNTS)
    return rng.choice(TEXT_POOLS.get(field_name, DEFAULT_TEXT_POOL))


def _generate_record(rng: random.Random, schema: StructType) -> dict:
    return {
        field.name: _generate_value(rng, field.name, field.dataType) for field in schema
    }


def _versions(
    rng: random.Random, extract: str, ids: list[str], presence: float, edits: float
) -> list[dict]:
    """Generate versions of each id in a random subset of runs, with field updates and duplicates."""
    schema, rows = EXTRACT_SCHEMAS[extract], []
    for key in ids:
        record = _generate_record(rng, schema)
        for run_ts in RUN_TIMESTAMPS:
            updates = _generate_record(rng, schema)
            record |= {
                name: value for name, value in updates.items() if rng.random() < edits
            }
            if rng.random() < presence:
                row = record | {
                    schema.names[0]: key,
                    "batchid": f"run {run_ts}",
                    "creationdate": run_ts,
                }
                rows += [_cap_early_run_dates(row, run_ts)] * rng.choice([1, 1, 1, 3])
    return rows


def _cap_early_run_dates(row: dict, run_ts: datetime) -> dict:
    """Cap dates in early runs at the run timestamp, so later runs can exceed the high-water mark."""
    if run_ts >= RUN_TIMESTAMPS[3]:
        return row
    limits = {"creation": run_ts, "transaction_date": run_ts.date()}
    return row | {
        name: min(row[name], limit) for name, limit in limits.items() if row.get(name)
    }


def _generate_saved_filter(rng: random.Random, filter_id: int) -> dict:
    def sample_date() -> date:
        return REPORT_DATE + timedelta(days=rng.choice(DAY_OFFSETS))

    def sample_names(pool: list[str]) -> list[str | None]:
        return rng.choice([[], [], [], [None], rng.choices([*pool, None], k=25)])

    return {
        "filter_id": filter_id,
        "start_date": rng.choice([date(1900, 1, 1), date(2025, 1, 1), sample_date()]),
        "end_date": rng.choice([date(2100, 1, 1), date(2025, 12, 31), sample_date()]),
        "customers": sample_names(CUSTOMER_NAMES),
        "items": sample_names(ITEM_NAMES),
        "delivery_status": rng.choice(
            ["All", "On Time", "Overdue", "Upcoming", "Urgent (< 3 days)", "Other"]
        ),
        "min_value": rng.choice([0.0, 0.0, -5.0, 0.01, 100.0]),
        "so_search": rng.choice(["", "", "", "1", "q-", "SO", "_", "%"]),
    }


def _add_source_noise(rng: random.Random, value: object) -> object:
    """Simulate dirty source data with missing fields, quoted numbers and malformed dates."""
    if isinstance(value, dict):
        return {
            name: _add_source_noise(rng, item)
            for name, item in value.items()
            if rng.random() < 0.93
        }
    if isinstance(value, list):
        return [_add_source_noise(rng, item) for item in value]
    if isinstance(value, datetime):
        return value.isoformat(" ")
    if isinstance(value, date):
        return rng.choice(
            [str(value)] * 9 + ["", "2025-02-30", "0000-00-00", "2025-6-1", "2025"]
        )
    if isinstance(value, float):
        return rng.choice([value] * 12 + [str(value), "n/a", "NaN", "7d", True, [1]])
    return value


def _generate_document(rng: random.Random, doctype: str) -> dict:
    note = {"name": "memo", "customer": "nested", "text": 'say "hi" \\ [{x}]'}
    return _add_source_noise(rng, _generate_record(rng, DOCUMENT_SCHEMAS[doctype])) | {
        "custom_note": note
    }


def _to_random_format_json(rng: random.Random, value: object) -> str:
    flags = {name: rng.random() < 0.5 for name in ("sort_keys", "ensure_ascii")}
    return json.dumps(value, indent=rng.choice([None, 1]), **flags)


def _generate_fetches(rng: random.Random) -> list[dict]:
    """Generate fetches per doctype across three snapshots, plus one run where every fetch fails."""
    names = dict(
        zip(
            DOCTYPES,
            [ORDER_IDS, INVOICE_IDS, QUOTATION_IDS, CUSTOMER_NAMES, ITEM_CODES],
        )
    )
    rows = []
    for doctype in DOCTYPES:
        initial = {
            name: _generate_document(rng, doctype) for name in names[doctype][:16]
        }
        after_upserts = initial | {
            name: _generate_document(rng, doctype) for name in names[doctype][12:18]
        }
        after_deletes = dict(list(after_upserts.items())[3:])
        all_failed = dict.fromkeys(initial)
        snapshots = [
            initial,
            initial,
            after_upserts,
            initial,
            after_deletes,
            after_deletes,
        ]
        snapshots.insert(rng.randrange(len(RUN_TIMESTAMPS)), all_failed)
        for run_ts, snapshot in zip(RUN_TIMESTAMPS, snapshots, strict=True):
            batch = {
                "doctype": doctype,
                "batchid": f"{rng.random()}",
                "creationdate": run_ts,
            }
            for name, document in snapshot.items():
                bodies = [rng.choice(CORRUPT_BODIES)]
                if document:
                    stale = _to_random_format_json(
                        rng, _generate_document(rng, doctype)
                    )
                    valid = _to_random_format_json(rng, document)
                    retried = [*bodies, valid]
                    refetched = [stale, valid, valid[:-1]]
                    bodies = rng.choice([[valid], [valid], retried, refetched])
                rows += [batch | {"name": name, "body": body} for body in bodies]
    return [row | {"fetch_id": fetch_id} for fetch_id, row in enumerate(rows)]


def _generate_pages(rng: random.Random) -> list[dict]:
    """Generate pages per doctype: batch ids and timestamps sort differently, and one batch is inactive."""
    batches = [
        ("scheduled_1", RUN_TIMESTAMPS[0]),
        ("manual_2", RUN_TIMESTAMPS[1]),
        ("scheduled_3", RUN_TIMESTAMPS[3]),
    ]
    rows = []
    for doctype in DOCTYPES:
        for batch_id, run_ts in batches:
            batch = {
                "doctype": doctype,
                "batchid": batch_id,
                "creationdate": str(run_ts),
            }
            valid_pages = [
                _to_random_format_json(
                    rng, [_generate_document(rng, doctype) for _ in range(4)]
                )
                for _ in range(4)
            ]
            for page_index, data in enumerate(
                [*valid_pages, valid_pages[0], *EDGE_CASE_PAGES]
            ):
                is_latest = batch_id != "scheduled_3" and page_index != 1
                page = {"data": data, "md5": f"{page_index % 4}", "islatest": is_latest}
                rows.append(batch | page)
    return rows
