"""Declarative descriptions of the listing feed, the staging table and the star schema.

Everything the operators need to know about columns lives here, so the operators stay generic:
a field spec says where a flat column comes from in a nested feed result, a dimension spec says
how a dimension is keyed and numbered, and the table schemas fix the declared types that every
write is coerced to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FieldSpec:
    """One flat listing column read from a path inside a feed result.

    ``path`` is a JSON path relative to one result object. ``kind`` is ``string``, ``double`` or
    ``array<string>``. A ``required`` field's key must exist (an explicit JSON null counts as
    present); a missing optional field is simply NULL.
    """

    name: str
    path: str
    kind: str
    required: bool = False


# The 22 listing fields, in staged column order, with the feed path each one is read from.
LISTING_FIELDS: tuple[FieldSpec, ...] = (
    FieldSpec("property_id", "$.property_id", "string", required=True),
    FieldSpec("list_date", "$.list_date", "string"),
    FieldSpec("list_price", "$.list_price", "double"),
    FieldSpec("feature", "$.tags", "array<string>"),
    FieldSpec("tax_id", "$.tax_record.public_record_id", "string"),
    FieldSpec("photo", "$.primary_photo.href", "string"),
    FieldSpec("line", "$.location.address.line", "string", required=True),
    FieldSpec("status", "$.status", "string", required=True),
    FieldSpec("broker", "$.branding[0].name", "string"),
    FieldSpec("year_built", "$.description.year_built", "double"),
    FieldSpec("total_sqft", "$.description.lot_sqft", "double"),
    FieldSpec("building_sqft", "$.description.sqft", "double"),
    FieldSpec("baths", "$.description.baths", "double"),
    FieldSpec("state", "$.location.address.state", "string"),
    FieldSpec("county", "$.location.county.name", "string"),
    FieldSpec("city", "$.location.address.city", "string"),
    FieldSpec("postal_code", "$.location.address.postal_code", "string"),
    FieldSpec("stories", "$.description.stories", "double"),
    FieldSpec("beds", "$.description.beds", "double"),
    FieldSpec("garage", "$.description.garage", "double"),
    FieldSpec("type", "$.description.type", "string"),
    FieldSpec("name", "$.description.name", "string"),
)

# Where the results array sits inside a response body.
RESULTS_PATH = "$.data.home_search.results"

_KIND_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "array<string>": T.ArrayType(T.StringType()),
}

LISTING_SCHEMA = T.StructType(
    [T.StructField(f.name, _KIND_TYPES[f.kind], True) for f in LISTING_FIELDS]
)
LISTING_COLUMNS: tuple[str, ...] = tuple(f.name for f in LISTING_FIELDS)

# Staged listings: the flat fields plus the run date they were landed under (the partition column).
STAGING_SCHEMA = T.StructType(
    list(LISTING_SCHEMA.fields) + [T.StructField("run_date", T.DateType(), True)]
)
STAGING_COLUMNS: tuple[str, ...] = tuple(f.name for f in STAGING_SCHEMA.fields)

# Listing fields whose warehouse type is an integer, truncated toward zero.
INTEGER_FIELDS = ("year_built", "baths", "stories", "beds", "garage")


@dataclass(frozen=True)
class DimensionSpec:
    """An insert-only dimension with a dense surrogate key.

    ``key_cols`` form the natural key (compared exactly, NULL never matching). New members are
    numbered after the largest existing key in ``order_cols`` order. ``derived`` maps extra
    column names to SQL expressions over the key columns. ``delta_col`` is the column that
    says which day a member was added, used to publish a day's new rows.
    """

    name: str
    key_cols: tuple[str, ...]
    sk_col: str
    order_cols: tuple[str, ...]
    schema: T.StructType
    derived: tuple[tuple[str, str], ...] = ()
    has_insert_date: bool = True
    drop_null_keys: bool = True
    delta_col: str = "insert_date"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DIM_DATE = DimensionSpec(
    name="dim_date",
    key_cols=("date",),
    sk_col="sk_date",
    order_cols=("date",),
    schema=_schema(
        ("sk_date", T.LongType()), ("date", T.DateType()),
        ("month", T.DateType()), ("year", T.IntegerType()),
    ),
    derived=(("month", "trunc(date, 'MM')"), ("year", "year(date)")),
    has_insert_date=False,
    drop_null_keys=False,
    delta_col="date",
)
DIM_BROKER = DimensionSpec(
    name="dim_broker",
    key_cols=("broker",),
    sk_col="sk_broker",
    order_cols=("broker",),
    schema=_schema(
        ("sk_broker", T.LongType()), ("broker", T.StringType()), ("insert_date", T.DateType()),
    ),
)
DIM_TYPE = DimensionSpec(
    name="dim_type",
    key_cols=("type",),
    sk_col="sk_type",
    order_cols=("type",),
    schema=_schema(
        ("sk_type", T.LongType()), ("type", T.StringType()), ("insert_date", T.DateType()),
    ),
)
DIM_YEAR_BUILT = DimensionSpec(
    name="dim_year_built",
    key_cols=("year_built",),
    sk_col="sk_year_built",
    order_cols=("year_built",),
    schema=_schema(
        ("sk_year_built", T.LongType()), ("year_built", T.IntegerType()),
        ("insert_date", T.DateType()),
    ),
)
DIM_LOCATION = DimensionSpec(
    name="dim_location",
    key_cols=("state", "county", "city", "postal_code"),
    sk_col="sk_location",
    # Numbered by city first, then the other parts so that ties are deterministic.
    order_cols=("city", "state", "county", "postal_code"),
    schema=_schema(
        ("sk_location", T.LongType()), ("state", T.StringType()), ("county", T.StringType()),
        ("city", T.StringType()), ("postal_code", T.StringType()), ("insert_date", T.DateType()),
    ),
)

DIMENSIONS: tuple[DimensionSpec, ...] = (DIM_DATE, DIM_BROKER, DIM_TYPE, DIM_YEAR_BUILT, DIM_LOCATION)
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}

FACT_TABLE = "fact_property_listing"

FACT_SCHEMA = _schema(
    ("insert_date", T.DateType()),
    ("list_time", T.StringType()),
    ("property_id", T.LongType()),
    ("name", T.StringType()),
    ("list_price", T.DoubleType()),
    ("feature", T.ArrayType(T.StringType())),
    ("photo", T.StringType()),
    ("line", T.StringType()),
    ("status", T.StringType()),
    ("total_sqft", T.DoubleType()),
    ("building_sqft", T.DoubleType()),
    ("baths", T.IntegerType()),
    ("stories", T.IntegerType()),
    ("beds", T.IntegerType()),
    ("garage", T.IntegerType()),
    ("tax_id", T.StringType()),
    ("sk_date", T.LongType()),
    ("sk_location", T.LongType()),
    ("sk_type", T.LongType()),
    ("sk_year_built", T.LongType()),
    ("sk_broker", T.LongType()),
)
FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)

# Foreign key of the fact table -> the dimension it points into.
FACT_KEYS: tuple[tuple[str, DimensionSpec], ...] = (
    ("sk_date", DIM_DATE),
    ("sk_location", DIM_LOCATION),
    ("sk_type", DIM_TYPE),
    ("sk_year_built", DIM_YEAR_BUILT),
    ("sk_broker", DIM_BROKER),
)

# The tables a day's publish exports, in order, with the column that selects the day.
PUBLISHED_TABLES: tuple[tuple[str, str], ...] = tuple(
    [(d.name, d.delta_col) for d in DIMENSIONS] + [(FACT_TABLE, "insert_date")]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {d.name: d.schema for d in DIMENSIONS}
TABLE_SCHEMAS[FACT_TABLE] = FACT_SCHEMA



# The two listing feeds each run asks for.
ENDPOINTS: tuple[str, ...] = ("for_sale", "for_rent")
PAGE_SIZE = 200
SORT_ORDER = "newest"
