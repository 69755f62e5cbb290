"""The star schema: three dimension tables and one fact table, with their keys, length limits and sort orders."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
MONEY = DecimalType(10, 2)


def build_schema(types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """Definition of a warehouse table and its raw source dataset.

    Attributes:
        name: the table's name in the warehouse.
        dataset: the name of its raw and cleaned CSV dataset.
        key: its primary key. For a dimension, the fact table's foreign key has the same name.
        raw_types: the source columns and their types.
        derived_types: the columns added or cast during cleaning, and their types.
        text_limits: the maximum string length per column, in code points, excluding trailing spaces.
        truncated: integer columns whose fractional values are truncated instead of rounded.
        sort_by: the sort order within each file, which lets filtered reads skip row groups.
    """

    name: str
    dataset: str
    key: str
    raw_types: Mapping[str, DataType]
    derived_types: Mapping[str, DataType] = field(default_factory=dict)
    text_limits: Mapping[str, int] = field(default_factory=dict)
    truncated: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, DataType]:
        return {**self.raw_types, **self.derived_types}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.types if name != self.key]

    @property
    def schema(self) -> StructType:
        return build_schema(self.types)

    def __repr__(self) -> str:
        return self.name


PRODUCTS = Table(
    name="dimproduct",
    dataset="products",
    key="productid",
    raw_types={
        "productid": ID,
        "productname": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "costprice": MONEY,
        "saleprice": MONEY,
    },
    text_limits={"productname": 100, "category": 50, "subcategory": 50},
    sort_by=("productid",),
)

STORES = Table(
    name="dimstore",
    dataset="stores",
    key="storeid",
    raw_types={"storeid": ID, "storename": TEXT, "city": TEXT, "region": TEXT},
    text_limits={"storename": 100, "city": 50, "region": 50},
    sort_by=("region", "storeid"),
)

DATES = Table(
    name="dimdate",
    dataset="calendar",
    key="dateid",
    raw_types={
        "dateid": ID,
        "date": TEXT,
        "year": INT,
        "quarter": INT,
        "month": INT,
        "day": INT,
        "weekday": TEXT,
    },
    derived_types={"date": DATE, "weeknumber": INT, "isweekend": BOOLEAN},
    text_limits={"weekday": 15},
    sort_by=("month", "year", "weeknumber", "isweekend"),
)

SALES = Table(
    name="factsales",
    dataset="sales",
    key="salesid",
    raw_types={
        "salesid": ID,
        "dateid": ID,
        "productid": ID,
        "storeid": ID,
        "qtysold": INT,
        "revenue": MONEY,
    },
    truncated=("dateid",),
    sort_by=("storeid",),
)

DIMENSIONS = (PRODUCTS, STORES, DATES)
STAR_TABLES = (*DIMENSIONS, SALES)
TABLES = {table.name: table for table in STAR_TABLES}

# Maps raw city spellings to standard names. Used for cleaning and never loaded into the warehouse.
CITY_LOOKUP = "cities_lookup"
CITY_LOOKUP_TYPES = {"rawcity": TEXT, "standardcity": TEXT}

# The allowed columns for each of the five datasets in a raw extract.
RAW_DATASETS = {table.dataset: list(table.raw_types) for table in STAR_TABLES} | {
    CITY_LOOKUP: list(CITY_LOOKUP_TYPES)
}
