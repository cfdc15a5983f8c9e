"""Schema definitions for every layer and constraints for the warehouse tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    return StructType([column for schema in schemas for column in schema])


def with_run_date(schema: StructType) -> StructType:
    """Prepend a ``run_date`` column to the schema of a table stored per daily run."""
    return concat_schemas(columns(run_date=DATE), schema)


# Required fields of every market record.
RECORD = columns(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    market_cap_rank=LONG,
    total_volume=DOUBLE,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    last_updated=STRING,
)
FULL_RECORD = concat_schemas(
    RECORD,
    columns(
        circulating_supply=DOUBLE,
        roi=columns(times=DOUBLE, currency=STRING, percentage=DOUBLE),
        notice=STRING,
    ),
)
DELIVERY_METADATA = columns(quote_id=LONG, fetched_at=TIMESTAMP)
QUOTES = concat_schemas(DELIVERY_METADATA, FULL_RECORD)

# One point in a coin's price time series. The field order makes the struct sort chronologically.
TICK = columns(updated_at=TIMESTAMP, quote_id=LONG, current_price=DOUBLE)

ENVELOPES = columns(
    envelope_id=LONG, object_key=STRING, landed_at=TIMESTAMP, body=STRING
)

CLEAN_QUOTE = columns(
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    market_cap_rank=LONG,
    total_volume=DOUBLE,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_pct_24h=DOUBLE,
    collected_at=TIMESTAMP,
)
SILVER = with_run_date(concat_schemas(columns(pos=LONG), CLEAN_QUOTE))

DIM_CATEGORY = columns(category_key=LONG, category_name=STRING, category_desc=STRING)
DIM_PLATFORM = columns(platform_key=LONG, platform_name=STRING, blockchain=STRING)
DIM_CRYPTO = columns(
    crypto_key=LONG,
    coin_id=STRING,
    name=STRING,
    symbol=STRING,
    category_key=LONG,
    platform_key=LONG,
)
DIM_DATE = columns(
    date_key=LONG,
    full_date=DATE,
    year=LONG,
    quarter=LONG,
    month=LONG,
    month_name=STRING,
    week=LONG,
    day=LONG,
    day_name=STRING,
    is_weekend=BOOLEAN,
)
FOREIGN_KEYS = ("crypto_key", "date_key", "category_key", "platform_key")
MEASURES = (
    "current_price",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_pct_24h",
    "total_volume",
    "market_cap",
)
FACT = columns(
    fact_id=LONG,
    **dict.fromkeys(FOREIGN_KEYS, LONG),
    **dict.fromkeys(MEASURES, DOUBLE),
    market_cap_rank=LONG,
)
COIN_MAPPING = columns(coin_id=STRING, category_key=LONG, platform_key=LONG)


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a dimensional model table. The first column is the primary key."""

    schema: StructType
    also_unique: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def required(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.nullable]


FACT_TABLE = "fact_crypto_prices"
DIMENSIONS = ("dim_category", "dim_platform", "dim_crypto", "dim_date")
# Manually maintained or bounded by the calendar, so they fit in one task and need no shuffle.
SMALL_DIMENSIONS = ("dim_category", "dim_platform", "dim_date")
MODEL = {
    "dim_category": TableSpec(
        DIM_CATEGORY,
        also_unique=("category_name",),
        nullable=("category_desc",),
        max_length={"category_name": 100, "category_desc": 255},
    ),
    "dim_platform": TableSpec(
        DIM_PLATFORM,
        also_unique=("platform_name",),
        max_length={"platform_name": 100, "blockchain": 100},
    ),
    "dim_crypto": TableSpec(
        DIM_CRYPTO,
        also_unique=("coin_id",),
        max_length={"coin_id": 100, "name": 100, "symbol": 20},
        references={"category_key": "dim_category", "platform_key": "dim_platform"},
    ),
    "dim_date": TableSpec(
        DIM_DATE,
        also_unique=("full_date",),
        max_length={"month_name": 20, "day_name": 20},
    ),
    FACT_TABLE: TableSpec(
        FACT,
        references={
            "crypto_key": "dim_crypto",
            "date_key": "dim_date",
            "category_key": "dim_category",
            "platform_key": "dim_platform",
        },
    ),
}
