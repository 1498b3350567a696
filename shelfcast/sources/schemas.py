"""Input table schemas: column types and required columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfcast.errors import MissingColumnsError

INDEX_COLUMN = "line_id"


@dataclass(frozen=True)
class TableSchema:
    """Declared column types of a table. Missing columns that are not ``required`` are read as null."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def widened(self, df: DataFrame) -> "TableSchema":
        """Return this schema extended with any extra columns of ``df``, keeping their types."""
        extra_types = {
            name: dtype for name, dtype in df.dtypes if name not in self.types
        }
        return replace(self, types={**self.types, **extra_types})

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate required columns, then select and cast the declared columns, replacing NaN with null.

        NaN denotes a missing value, but Spark would sort it above every number and propagate it through sums.
        """
        input_columns = df.columns
        require_columns(input_columns, self.required, self.name)
        select_exprs = []
        for name, dtype in self.types.items():
            quoted_name = "`" + name.replace("`", "``") + "`"
            cast_expr = (
                f"CAST({quoted_name if name in input_columns else 'NULL'} AS {dtype})"
            )
            select_exprs.append(
                f"nanvl({cast_expr}, NULL) AS {quoted_name}"
                if dtype == "double"
                else f"{cast_expr} AS {quoted_name}"
            )
        return df.selectExpr(*select_exprs)


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingColumnsError``, naming the table and all missing columns, if any required column is absent."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(table_name, missing)


_SERIES_LOG_TYPES = {
    INDEX_COLUMN: "bigint",
    "date": "date",
    "item_id": "string",
    "store_id": "bigint",
}
_SALES_TYPES = {
    **_SERIES_LOG_TYPES,
    "quantity": "double",
    "price_base": "double",
    "sum_total": "double",
}

# Columns that every sales file must contain.
REQUIRED_SALES_COLUMNS = ("date", "item_id", "quantity", "store_id")

OFFLINE_SALES = TableSchema(
    "offline_sales", _SALES_TYPES, (INDEX_COLUMN, *REQUIRED_SALES_COLUMNS)
)
ONLINE_SALES = TableSchema(
    "online_sales", _SALES_TYPES, (INDEX_COLUMN, *REQUIRED_SALES_COLUMNS)
)
PRODUCT_CATALOG = TableSchema(
    "product_catalog",
    {
        "item_id": "string",
        "dept_name": "string",
        "class_name": "string",
        "subclass_name": "string",
        "weight_volume": "double",
        "weight_netto": "double",
        "fatness": "double",
    },
    ("item_id", "dept_name", "class_name"),
)
STORES = TableSchema(
    "stores",
    {"store_id": "bigint", "format": "string", "city": "string", "area": "double"},
    ("store_id", "format", "city"),
)
PRICE_HISTORY = TableSchema(
    "price_history",
    {**_SERIES_LOG_TYPES, "price": "double"},
    ("date", "item_id", "store_id", "price"),
)
DISCOUNTS_HISTORY = TableSchema(
    "discounts_history",
    {**_SERIES_LOG_TYPES, "promo_price": "double", "promo_type": "string"},
    ("date", "item_id", "store_id"),
)
HOLIDAYS = TableSchema(
    "holidays", {"date": "date", "holiday_name": "string"}, ("date",)
)
FORECAST_REQUESTS = TableSchema(
    "forecast_requests",
    {"row_id": "bigint", "item_id": "string", "store_id": "bigint", "date": "string"},
    ("row_id", "item_id", "store_id", "date"),
)
FORECAST = TableSchema(
    "submitted_forecast",
    {"row_id": "bigint", "quantity": "double"},
    ("row_id", "quantity"),
)
API_REQUESTS = TableSchema(
    "api_requests",
    {"request_id": "bigint", "received_at": "timestamp", "payload": "string"},
    ("request_id", "payload"),
)
SALES_CSV_FILES = TableSchema(
    "sales_csv_files",
    {"file_id": "bigint", "channel": "string", "content": "string"},
    ("file_id", "channel", "content"),
)

TABLE_SCHEMAS = {
    schema.name: schema
    for schema in (
        OFFLINE_SALES,
        ONLINE_SALES,
        PRODUCT_CATALOG,
        STORES,
        PRICE_HISTORY,
        DISCOUNTS_HISTORY,
        HOLIDAYS,
        FORECAST_REQUESTS,
        FORECAST,
        API_REQUESTS,
        SALES_CSV_FILES,
    )
}
