"""The four retail datasets and the business definitions shared by all jobs.

Sources deliver multiple versions of an entity: an order or customer is resent with each correction, and
files may contain duplicates. The ``get_current_*`` functions define which version is current. Each takes the
source records and the required columns, and shuffles only those columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.money import to_cents
from tillhouse.functions.text import is_email
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.history import HistorySpec
from tillhouse.operators.rules import filter_valid_rows
from tillhouse.sources.scratch import Scratch

ARRIVAL_ORDER = ("landed_at", "record_id")
UPDATE_ORDER = ("updated_at", "record_id")


@dataclass(frozen=True)
class Dataset:
    """A source feed with its business ``key``, attribute columns (``values``) and version sort columns (``order``)."""

    name: str
    key: str
    values: Sequence[str]
    order: Sequence[str]

    @property
    def stamps(self) -> Sequence[str]:
        """The audit columns that distinguish versions of a record."""
        return tuple(dict.fromkeys([*self.order, *ARRIVAL_ORDER]))

    def latest(
        self,
        df: DataFrame,
        *columns: str,
        scratch: Scratch | None = None,
        repeated: DataFrame | None = None
    ) -> DataFrame:
        """Return the key and ``columns`` of the latest record per non-null key. See ``latest_per_key`` for options."""
        output_cols = list(dict.fromkeys([self.key, *columns]))
        versions = filter_not_null(df, self.key).select(
            *dict.fromkeys([*output_cols, *self.order])
        )
        return latest_per_key(
            versions, [self.key], self.order, scratch, repeated
        ).select(*output_cols)


ORDERS = Dataset(
    "orders",
    "order_id",
    (
        "customer_id",
        "product_id",
        "region_id",
        "order_date",
        "quantity",
        "total_amount",
    ),
    ARRIVAL_ORDER,
)
CUSTOMERS = Dataset(
    "customers",
    "customer_id",
    ("first_name", "last_name", "email", "city", "state"),
    UPDATE_ORDER,
)
PRODUCTS = Dataset(
    "products", "product_id", ("product_name", "brand", "price"), UPDATE_ORDER
)
REGIONS = Dataset("regions", "region_id", ("region_name",), ARRIVAL_ORDER)

DATASETS = {dataset.name: dataset for dataset in (ORDERS, CUSTOMERS, PRODUCTS, REGIONS)}

# Data quality rules a product row must pass to enter the dimension, keyed by the names used in rule metrics.
PRODUCT_ID_RULE = "rule1"
PRODUCT_RULES = {
    PRODUCT_ID_RULE: "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
}

ORDER_RULES = {
    "has_order_id": "order_id IS NOT NULL",
    "has_references": "customer_id IS NOT NULL AND product_id IS NOT NULL",
    "has_amount": "total_amount IS NOT NULL",
    "nonzero_quantity": "quantity <> 0",
    "dated_by_landing": "order_date <= landed_at",
}

PRODUCT_HISTORY = HistorySpec(PRODUCTS.key, PRODUCTS.values)
CUSTOMER_HISTORY = HistorySpec(CUSTOMERS.key, CUSTOMERS.values)


def get_current_orders(
    orders: DataFrame,
    *columns: str,
    scratch: Scratch | None = None,
    repeated: DataFrame | None = None
) -> DataFrame:
    """Return the most recently delivered record for each order."""
    return ORDERS.latest(orders, *columns, scratch=scratch, repeated=repeated)


def get_current_sales(orders: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each order, with its amount as integer ``cents`` for exact sums."""
    return get_current_orders(
        orders.withColumn("cents", to_cents(F.col("total_amount"))), *columns, "cents"
    )


def get_current_customers(
    customers: DataFrame, *columns: str, emails: Observation | None = None
) -> DataFrame:
    """Return each customer's latest record if its email is valid, with no fallback to an older valid record.

    The ``emails`` observation collects ``checked_count``, the number of latest records before the email filter.
    """
    latest_df = CUSTOMERS.latest(
        customers.withColumn("_valid", is_email(F.col("email"))), *columns, "_valid"
    )
    if emails is not None:
        latest_df = latest_df.observe(emails, F.count("*").alias("checked_count"))
    return latest_df.where("_valid").drop("_valid")


def filter_valid_customers(customers: DataFrame) -> DataFrame:
    """Return all customer versions with a non-null ID and a valid email."""
    return filter_not_null(customers, CUSTOMERS.key).where(is_email(F.col("email")))


def normalize_casing(customers: DataFrame) -> DataFrame:
    """Lowercase the email and title-case the names, city and state, skipping missing columns."""
    existing_cols = [name for name in CUSTOMERS.values if name in customers.columns]
    return customers.withColumns(
        {
            name: (F.lower if name == "email" else F.initcap)(name)
            for name in existing_cols
        }
    )


def filter_valid_products(products: DataFrame) -> DataFrame:
    """Return all product versions that pass ``PRODUCT_RULES``."""
    return filter_valid_rows(products, PRODUCT_RULES)


def get_current_products(products: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid record for each product, matching its current version in the dimension."""
    return PRODUCTS.latest(filter_valid_products(products), *columns)


def get_current_regions(regions: DataFrame) -> DataFrame:
    """Return the most recently delivered name for each region."""
    return REGIONS.latest(regions, *REGIONS.values)
