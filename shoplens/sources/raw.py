"""Reading the raw marketplace feeds.

The nine feeds arrive as one Parquet (or CSV) location per table. They are read
with the fixed schemas of :mod:`shoplens.sources.schemas`; exact repeated rows
are removed by the jobs that consume them, not here, so the quality report can
still count them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import RAW_SCHEMAS

# Text tokens that the original CSV feeds use for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Feeds with free text, whose quoted fields may hold line breaks. A CSV file of these is read by one task; the others
# hold only ids, numbers, times, codes and place names, so their files can be split.
FREE_TEXT_FEEDS = ("order_reviews", "products", "category_names")


@dataclass(frozen=True)
class RawTables:
    """The nine raw feeds as DataFrames, exactly as read."""

    shop_orders: DataFrame
    shop_customers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    category_names: DataFrame
    geolocation: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **tables: DataFrame) -> "RawTables":
        current = dict(self.items())
        current.update(tables)
        return RawTables(**current)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its fixed schema.

    CSV feeds are read with a header and doubled-quote escapes, and quoted fields
    of free-text feeds may go over several lines. The usual missing-value tokens become NULL; blank text stays as it is.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        text = (
            spark.read.option("header", True)
            .option("multiLine", name in FREE_TEXT_FEEDS)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .schema(_all_strings(schema))
            .csv(path)
        )
        cols = []
        for field in schema.fields:
            raw = F.col(field.name)
            cleaned = F.when(raw.isin(*MISSING_TOKENS), None).otherwise(raw)
            if field.dataType.typeName() == "string":
                cols.append(cleaned.alias(field.name))
            else:
                cols.append(cleaned.try_cast(field.dataType).alias(field.name))
        return text.select(*cols)
    raise ValueError(f"unsupported raw format: {fmt}")


def _all_strings(schema):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    """Read the nine raw feeds found under ``data_dir`` as ``<table>.<fmt>``."""
    return RawTables(
        **{name: read_table(spark, table_path(data_dir, name, fmt), name, fmt) for name in RAW_SCHEMAS}
    )


def schema_violations(raw: RawTables) -> DataFrame:
    """Rows per table that break the fixed schema: a NULL in a required column.

    One row per table: ``table``, ``rows``, ``failing``. Type mismatches make the
    scan itself fail, so only nullability needs counting here.
    """
    parts = []
    for name, df in raw.items():
        required = [f.name for f in RAW_SCHEMAS[name].fields if not f.nullable]
        broken = F.lit(False)
        for c in required:
            broken = broken | F.col(c).isNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(broken).alias("failing"),
            ).select(F.lit(name).alias("table"), "rows", "failing")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) of schema_violations over the raw tables.
RAW_SCHEMA_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows, count(*) FILTER (WHERE "
    + " OR ".join(f"{f.name} IS NULL" for f in schema.fields if not f.nullable)
    + f") AS failing FROM {name}"
    for name, schema in RAW_SCHEMAS.items()
)
