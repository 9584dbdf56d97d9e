"""Names and declared schemas of the eight input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SALES = "menu_sales"
MENU = "menu"
MEMBERS = "members"
SUBSCRIPTIONS = "subscriptions"
PLANS = "subscription_plans"
TRANSACTIONS = "customer_transactions"
NODES = "customer_nodes"
REGIONS = "regions"
FACT_TABLES = (SALES, SUBSCRIPTIONS, TRANSACTIONS, NODES)

_LONG = LongType()
_DATE = DateType()
_TEXT = StringType()
_PRICE = DecimalType(12, 2)


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    SALES: _columns(customer_id=_LONG, order_date=_DATE, product_id=_LONG),
    MENU: _columns(product_id=_LONG, product_name=_TEXT, price=_PRICE),
    MEMBERS: _columns(customer_id=_LONG, join_date=_DATE),
    SUBSCRIPTIONS: _columns(customer_id=_LONG, plan_id=_LONG, start_date=_DATE),
    PLANS: _columns(plan_id=_LONG, plan_name=_TEXT, price=_PRICE),
    TRANSACTIONS: _columns(
        customer_id=_LONG, txn_date=_DATE, txn_type=_TEXT, txn_amount=_LONG
    ),
    NODES: _columns(
        customer_id=_LONG,
        region_id=_LONG,
        node_id=_LONG,
        start_date=_DATE,
        end_date=_DATE,
    ),
    REGIONS: _columns(region_id=_LONG, region_name=_TEXT),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def check_schema(
    table: str, actual_schema: StructType, file: str | None = None
) -> None:
    """Raise ``SchemaError`` listing every column that does not match the table's declared schema.

    Extra columns are allowed. Without this check Spark would read a missing column as nulls.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(
            f"{table}: {'; '.join(errors)}" + (f" in {file}" if file else "")
        )
