"""The data model: six source entities, three feeds and the star schema built from them.

Non-nullable fields are required by the warehouse. The lake accepts nulls in any column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from basketry.functions.ranges import IdRanges

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), False),
        StructField("user_id", LongType(), False),
        StructField("eval_set", StringType(), False),
        StructField("order_number", LongType(), False),
        StructField("order_dow", LongType(), False),
        StructField("order_hour_of_day", LongType(), False),
        StructField("days_since_prior_order", DoubleType()),
    ]
)
LINE_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), False),
        StructField("product_id", LongType(), False),
        StructField("add_to_cart_order", LongType(), False),
        StructField("reordered", LongType(), False),
    ]
)
PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("aisle_id", LongType()),
        StructField("department_id", LongType()),
    ]
)
AISLE_SCHEMA = StructType(
    [StructField("aisle_id", LongType()), StructField("aisle", StringType())]
)
DEPARTMENT_SCHEMA = StructType(
    [StructField("department_id", LongType()), StructField("department", StringType())]
)
ENVELOPE_FIELDS = [
    StructField("feed_id", LongType(), False),
    StructField("sent_at", TimestampNTZType(), False),
    StructField("received_at", TimestampNTZType(), False),
]

# The source caps days_since_prior_order at this value.
MAX_ORDER_GAP_DAYS = 30

# Ordering columns for messages with the same key; the message that sorts last is the latest.
MESSAGE_VERSION = ("sent_at", "feed_id")


@dataclass(frozen=True)
class Entity:
    """A source record type.

    ``name`` is the stem of its CSV files and its folder in the lake; ``table`` is its name in a
    snapshot, a folder that contains one ``<table>.parquet`` per table.
    """

    name: str
    table: str
    schema: StructType


ORDERS = Entity("orders", "basket_orders", ORDER_SCHEMA)
PRIOR_LINES = Entity("order_products__prior", "order_products_prior", LINE_SCHEMA)
TRAIN_LINES = Entity("order_products__train", "order_products_train", LINE_SCHEMA)
PRODUCTS = Entity("products", "products", PRODUCT_SCHEMA)
AISLES = Entity("aisles", "aisles", AISLE_SCHEMA)
DEPARTMENTS = Entity("departments", "departments", DEPARTMENT_SCHEMA)
ENTITIES = (ORDERS, PRIOR_LINES, TRAIN_LINES, PRODUCTS, AISLES, DEPARTMENTS)


@dataclass(frozen=True)
class Feed:
    """A change feed; each message has the common envelope and one version of a source row."""

    name: str
    payload: StructType

    @property
    def schema(self) -> StructType:
        return StructType(ENVELOPE_FIELDS + self.payload.fields)


ORDER_FEED = Feed("order_feed", ORDER_SCHEMA)
LINE_FEED = Feed("line_feed", LINE_SCHEMA)
PRODUCT_FEED = Feed("product_feed", PRODUCT_SCHEMA)


@dataclass(frozen=True)
class Fact:
    """A fact table definition: source entities, partitioning, sort order and upsert key."""

    name: str
    staging: str
    entities: tuple[Entity, ...]
    range_id: str
    range_column: str
    sort_columns: tuple[str, ...]
    key: tuple[str, ...]
    ranges: IdRanges = IdRanges()

    @property
    def schema(self) -> StructType:
        return self.entities[0].schema

    @property
    def quarantine(self) -> str:
        """Table of rows rejected by the last full load."""
        return f"{self.name}_quarantine"

    @property
    def feed_quarantine(self) -> str:
        """Table of messages rejected by merges."""
        return f"{self.name}_feed_quarantine"

    @property
    def corrections(self) -> str:
        """Table of merge-on-read corrections to the fact's data files, one message per key."""
        return f"{self.name}_corrections"

    @property
    def merge_log(self) -> str:
        """Table of the latest message version per key already merged into the fact's data files."""
        return f"{self.name}_merge_log"


FACT_ORDER = Fact(
    name="fact_order",
    staging="stg_order",
    entities=(ORDERS,),
    range_id="user_id",
    range_column="user_range",
    sort_columns=("order_id",),
    key=("order_id",),
)
FACT_LINE = Fact(
    name="fact_order_product",
    staging="stg_order_product",
    entities=(PRIOR_LINES, TRAIN_LINES),
    range_id="order_id",
    range_column="order_range",
    sort_columns=("add_to_cart_order", "order_id"),
    key=("order_id", "add_to_cart_order"),
)
FACTS = {fact.name: fact for fact in (FACT_ORDER, FACT_LINE)}
DIMENSIONS = {
    "dim_aisle": AISLES,
    "dim_department": DEPARTMENTS,
    "dim_product": PRODUCTS,
}
