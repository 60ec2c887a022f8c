"""Fact rows: normalised listings with their five surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed import specs
from homefeed.operators import joins


def resolve_keys(rows: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join every row to each dimension on its natural key; a missing member gives NULL."""
    out = rows
    for sk_col, spec in specs.FACT_KEYS:
        out = joins.lookup_key(out, dims[spec.name], spec.key_cols, sk_col)
    return out


def fact_projection(resolved: DataFrame) -> DataFrame:
    """The 21 fact columns: the listing day lands in ``insert_date`` and keys replace names."""
    cols = []
    for f in specs.FACT_SCHEMA.fields:
        src = "date" if f.name == "insert_date" else f.name
        cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return resolved.select(*cols)


def fact_rows(batch: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One fact per accepted batch row, repeats kept."""
    return fact_projection(resolve_keys(batch, dims))


# DuckDB statements of the fact shaping, used as test oracles.
def duck_fact_rows(batch_sql: str, dim_sql: dict[str, str]) -> str:
    """DuckDB facts of a normalised day batch, looking keys up in the given dimension relations."""
    d = dim_sql
    return f"""
WITH b AS ({batch_sql})
SELECT b.date AS insert_date, b.list_time, b.pid AS property_id, b.name, b.list_price, b.feature, b.photo,
  b.line, b.status, b.total_sqft, b.building_sqft, b.baths_int AS baths, b.stories_int AS stories,
  b.beds_int AS beds, b.garage_int AS garage, b.tax_id,
  dd.sk_date, dl.sk_location, dt.sk_type, dy.sk_year_built, db.sk_broker
FROM b
LEFT JOIN ({d['dim_date']}) dd ON dd.date = b.date
LEFT JOIN ({d['dim_location']}) dl ON dl.state = b.state AND dl.county = b.county AND dl.city = b.city
  AND dl.postal_code = b.postal_code
LEFT JOIN ({d['dim_type']}) dt ON dt.type = b.type
LEFT JOIN ({d['dim_year_built']}) dy ON dy.year_built = b.year_int
LEFT JOIN ({d['dim_broker']}) db ON db.broker = b.broker
"""


def _dim_keys_sql(spec: specs.DimensionSpec) -> str:
    return f"SELECT {', '.join(spec.key_cols)}, {spec.sk_col} FROM {spec.name}"


def duck_fact_projection(day: str) -> str:
    from homefeed.operators.normalize import duck_day_batch
    return duck_fact_rows(duck_day_batch(day), {s.name: _dim_keys_sql(s) for s in specs.DIMENSIONS})


def duck_fact_listing(day: str) -> str:
    from homefeed.operators.dimensions import duck_new_members
    from homefeed.operators.normalize import duck_day_batch
    batch = duck_day_batch(day)
    dims = {}
    for s in specs.DIMENSIONS:
        keys = ", ".join([*s.key_cols, s.sk_col])
        dims[s.name] = f"{_dim_keys_sql(s)} UNION ALL SELECT {keys} FROM ({duck_new_members(s, day, batch)})"
    return duck_fact_rows(batch, dims)


FACT_PROJECTION_SQL = duck_fact_projection("2024-03-05")
FACT_LISTING_SQL = duck_fact_listing("2024-03-05")

LOOKUP_SINGLE_KEY_SQL = """
SELECT p.property_id, p.list_date, p.broker, p.run_date, d.sk_broker
FROM property_staging p LEFT JOIN dim_broker d ON d.broker = p.broker
"""

LOOKUP_COMPOSITE_KEY_SQL = """
SELECT p.property_id, p.list_date, p.state, p.county, p.city, p.postal_code, p.run_date, d.sk_location
FROM property_staging p LEFT JOIN dim_location d
  ON d.state = p.state AND d.county = p.county AND d.city = p.city AND d.postal_code = p.postal_code
"""
