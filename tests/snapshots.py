"""Builders for small test snapshots. All rows, names and malformed CSV lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.schemas import (
    AISLES,
    DEPARTMENTS,
    ENTITIES,
    LINE_FEED,
    ORDER_FEED,
    ORDERS,
    PRIOR_LINES,
    PRODUCT_FEED,
    PRODUCTS,
    TRAIN_LINES,
    Entity,
)
from basketry.sources.archive import CATALOG_ARCHIVE, ORDER_ARCHIVE

ARCHIVE_ARROW_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
FEEDS = (ORDER_FEED, LINE_FEED, PRODUCT_FEED)
SCHEMAS = {
    **{
        entity.table: to_arrow_schema(entity.schema.toNullable()) for entity in ENTITIES
    },
    **{feed.name: to_arrow_schema(feed.schema.toNullable()) for feed in FEEDS},
    ORDER_ARCHIVE: ARCHIVE_ARROW_SCHEMA,
    CATALOG_ARCHIVE: ARCHIVE_ARROW_SCHEMA,
}

WEEK_START = datetime(2025, 3, 2)
EDGE_IDS = [-(2**63), -5, 0, 99_999, 100_000, 39_999_999, 40_000_000, 2**40, 2**63 - 1]
EDGE_GAPS = [None, -1.0, 0.5, 29.75, 365.0, math.nan, math.inf, -math.inf]
EDGE_NAMES = [
    None,
    "",
    " padded ",
    'Say "Hi", Mom',
    "back\\",
    "tab\tbed",
    "café",
    "café",
]
EDGE_NAMES += ["Ａ wide", "\U0001f34e apple", "long " * 900]
GUEST, BAG = 1, 1


def write_snapshot(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a Parquet snapshot with the given rows. Unspecified tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.pop(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files to their relative paths without newline translation."""
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def order(
    order_id: int | None,
    user_id: int | None,
    order_number: int = 1,
    eval_set: str = "prior",
):
    """Build an order row with placeholder values for weekday, hour and days since prior order."""
    return (
        order_id,
        user_id,
        eval_set,
        order_number,
        2,
        9,
        None if order_number == 1 else 7.0,
    )


def write_uniform_snapshot(output_dir: Path, num_orders: int) -> str:
    """Write a snapshot with five 20-line orders per user, the last of which is in the train set."""
    rng = Random(num_orders)
    return write_snapshot(
        output_dir,
        basket_orders=[
            order(n, n // 5, n % 5 + 1, "train" if n % 5 == 4 else "prior")
            for n in range(num_orders)
        ],
        order_products_prior=[
            (n, product_id, position, 0)
            for n in range(num_orders)
            for position, product_id in enumerate(rng.sample(range(200), 20), start=1)
        ],
        products=[(n, f"product {n}", n % 4, n % 2) for n in range(200)],
        aisles=[(n, f"aisle {n}") for n in range(4)],
        departments=[(n, f"department {n}") for n in range(2)],
    )


def make_message(
    feed_id: int, sent_hour: float, payload: tuple, late_hours: float = 0
) -> tuple:
    """Build a feed row sent ``sent_hour`` hours after ``WEEK_START``."""
    sent_at = WEEK_START + timedelta(hours=sent_hour)
    return (feed_id, sent_at, sent_at + timedelta(hours=late_hours), *payload)


def generate_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a small dirty dataset skewed by a guest account, a shared order id and a large cart."""
    rng = Random(seed)
    products, aisles, departments = _generate_catalog(rng)
    orders, prior, train = _generate_order_history(rng)
    order_files = {
        **_generate_csv_files(
            rng, ORDERS, [row for row in orders if math.isfinite(row[6] or 0)]
        ),
        **_generate_csv_files(rng, PRIOR_LINES, prior),
        **_generate_csv_files(rng, TRAIN_LINES, train),
        **_generate_malformed_files(),
    }
    catalog_files = {
        **_generate_csv_files(
            rng, PRODUCTS, [*_generate_catalog(rng)[0][3:], (99, "new", 1, 1)]
        ),
        **_generate_csv_files(rng, AISLES, aisles),
        **_generate_csv_files(rng, DEPARTMENTS, departments),
    }
    return {
        ORDERS.table: orders,
        PRIOR_LINES.table: prior,
        TRAIN_LINES.table: train,
        PRODUCTS.table: products,
        AISLES.table: aisles,
        DEPARTMENTS.table: departments,
        ORDER_ARCHIVE: _to_archive_rows(order_files),
        CATALOG_ARCHIVE: _to_archive_rows(catalog_files),
        **_generate_feeds(rng, orders, prior),
    }


def _corrupt_rows(rng: Random, rows: list[tuple], fraction: float) -> list[tuple]:
    """Randomly drop rows, add duplicates, and add copies with a null or another row's value."""
    dirty_rows = [row for row in rows if rng.random() > fraction]
    for row in rng.sample(rows, math.ceil(3 * fraction * len(rows))):
        column_index = rng.randrange(len(row))
        value = rng.choice([row[column_index], None, rng.choice(rows)[column_index]])
        dirty_rows.append((*row[:column_index], value, *row[column_index + 1 :]))
    return rng.sample(dirty_rows, len(dirty_rows))


def _generate_catalog(rng: Random) -> tuple[list[tuple], list[tuple], list[tuple]]:
    products = [
        (n, rng.choice([*EDGE_NAMES, *[f"item {n}"] * 12]), n % 5 + 1, n % 5 // 2 + 1)
        for n in range(1, 41)
    ]
    products += [(2, "item 2", 4, 3), (3, "other", 4, 2)]
    products += [(41, "lost", 9, 1), (42, "bare", None, None), (43, "far", 2**40, -5)]
    aisles = [(1, "fruit"), (1, "fruit"), (2, "tea"), (2, "Tea"), (3, None), (4, "tea")]
    aisles += [(5, "soap"), (None, "nowhere")]
    departments = [(1, "fresh"), (1, "fresh"), (2, "pantry"), (2, "pantry "), (3, None)]
    departments += [(8, "idle"), (-5, "cellar")]
    return _corrupt_rows(rng, products, 0.06), aisles, departments


def _generate_order_history(
    rng: Random,
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    user_ids = [GUEST, *EDGE_IDS, *rng.sample(range(2, 300_000), 45)]
    order_ids = [*rng.sample(range(1, 400_000), 900), *EDGE_IDS]
    orders, lines = [], {"prior": [], "train": [], "test": []}
    for user_id in user_ids:
        num_orders = 150 if user_id == GUEST else rng.randint(1, 9)
        preferred_products = [BAG, 2, 3, *rng.sample(range(4, 46), 7)]
        for order_number in range(1, num_orders + 1):
            order_id = order_ids.pop()
            eval_set = (
                "prior" if order_number < num_orders else rng.choice(["train", "test"])
            )
            gap_days = (
                rng.choice([*EDGE_GAPS, *map(float, range(31))])
                if order_number > 1
                else None
            )
            raw_eval_set = rng.choice([eval_set] * 30 + ["Prior", "prior ", ""])
            dow_and_hour = rng.choice([0, 1, 6, 7]), rng.choice([0, 9, 23, 99])
            orders.append(
                (order_id, user_id, raw_eval_set, order_number, *dow_and_hour, gap_days)
            )
            cart = rng.sample(preferred_products, rng.randint(1, 8))
            if (user_id, order_number) == (GUEST, 20):
                cart = rng.choices([*range(1, 120), -3, 2**40], k=300)
            lines[eval_set] += [
                (order_id, product_id, position, rng.choice([0, 1] * 40 + [2, -1]))
                for position, product_id in enumerate(
                    cart, start=rng.choice([1] * 20 + [0, -9])
                )
            ]
    shared_order = orders[5]
    orders += [
        (shared_order[0], user_id, *shared_order[2:])
        for user_id in rng.sample(user_ids, 20)
    ]
    train = lines["train"] + lines["prior"][:5]
    return tuple(
        _corrupt_rows(rng, rows, 0.02) for rows in (orders, lines["prior"], train)
    )


def _generate_feeds(
    rng: Random, orders: list[tuple], lines: list[tuple]
) -> dict[str, list[tuple]]:
    order_ids = [
        *range(500_000, 500_020),
        *EDGE_IDS,
        *(line[0] for line in rng.sample(lines, 20)),
    ]
    user_ids = [GUEST] * 8 + [row[1] for row in rng.sample(orders, 20)]
    hour_by_order = {order_id: rng.randrange(1, 48) for order_id in order_ids}
    payloads = {
        ORDER_FEED: [
            order(order_id, rng.choice(user_ids), rng.randint(1, 4))
            for order_id in rng.choices(order_ids, k=90)
        ],
        LINE_FEED: [
            (order_id, rng.randint(1, 45), rng.randint(1, 4), rng.randint(0, 1))
            for order_id in rng.choices(order_ids, k=300)
        ],
        PRODUCT_FEED: [
            (product_id, rng.choice(EDGE_NAMES[:3]), rng.choice([1, 1, None]), 1)
            for product_id in [BAG] * 60 + rng.choices([None, *range(1, 50)], k=80)
        ],
    }
    feeds = {}
    for feed, rows in payloads.items():
        hour_offsets = (
            range(24) if feed is PRODUCT_FEED else [-1, 0, 0, 0.5, 1, 1.01, 7]
        )
        events = [
            (hour_by_order.get(row[0], 0) + rng.choice(hour_offsets), row)
            for row in rows
        ]
        events += [
            *rng.sample(events, 12),
            *((30, (row[0], None, *row[2:])) for row in rows[:2]),
        ]
        feeds[feed.name] = [
            make_message(
                feed_id,
                hour,
                row,
                0 if row[1] is None else rng.choice([0, 0, 2, 2.01, 16]),
            )
            for feed_id, (hour, row) in enumerate(rng.sample(events, len(events)))
        ]
    return feeds


def _generate_csv_files(
    rng: Random, entity: Entity, rows: Sequence[tuple]
) -> dict[str, list[str]]:
    """Split rows into two well-formed CSV files with random column order and different quoting."""
    files = {}
    for part, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        column_order = rng.sample(range(len(entity.schema)), len(entity.schema))
        buffer = io.StringIO()
        rows_with_header = [entity.schema.names, *rows[part::2]]
        records = [
            [row[column_index] for column_index in column_order]
            for row in rows_with_header
        ]
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
        files[f"export {part}/{entity.name}.csv"] = buffer.getvalue().split("\n")
    return files


def _generate_malformed_files() -> dict[str, list[str]]:
    header = "order_id,product_id,add_to_cart_order,reordered"
    name = f"{TRAIN_LINES.name}.csv"
    invalid_numbers = [
        "x",
        "1.5",
        "+1",
        "1e3",
        " 1",
        "1 ",
        "-",
        "٣",
        str(2**63),
        "9" * 21,
    ]
    order_header = ",".join(ORDERS.schema.names)
    invalid_gaps = ["1.", ".5", "NaN"]
    return {
        f"_header only/{name}": [header],
        f"edges=[50%+]/{name}": [
            header,
            f'{-(2**63)},"{2**63 - 1}",-0,{"0" * 30}1',
            "",
            ",,,",
        ],
        f"numbers/{name}": [
            header,
            *(f"1,2,{number},{number}" for number in invalid_numbers),
        ],
        f"quotes/{name}": [header, "1,2,3,0", '1,"2,3,0', '1,2"2,3,0', '1,"2"x,3,0'],
        f"counts/{name}": [header, "1,2,3", "1,2,3,0,", " ", "1,2,3,0"],
        f"two headers/{name}": [header, "1,2,3,0", header],
        f"no header/{name}": ["1,2,3,0", header],
        f"blank header/{name}": ["", header, "1,2,3,0"],
        f"upper case/{name}": [header.upper(), "1,2,3,0"],
        f"doubled column/{name}": [f"{header},reordered", "1,2,3,0,0"],
        f"open header/{name}": [f'"{header}', "1,2,3,0"],
        "gaps/orders.csv": [
            order_header,
            *(f"1,1,prior,2,0,0,{gap}" for gap in invalid_gaps),
        ],
        "Orders.csv": [order_header],
        "orders.csv.bak": [order_header],
        "notes.csv": ["a,b,c,d", f"1,1.5,,{'9' * 21}", "x,2,,3"],
    }


def _to_archive_rows(files: Mapping[str, list[str]]) -> list[tuple]:
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
