"""Raw-feed validation and reproducible simulated order flags.

The quality report reads the raw feeds as they arrive, before repeats are
removed: row counts, exact repeats, NULL keys, references that resolve to no
row, and orders past the ingest cutoff. The simulated flags are seeded hashes
of the row key, so they never depend on partitioning or row order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import FACT_KEY, TS, ts_literal, with_scalars
from shoplens.functions.ranking import seeded_uniform
from shoplens.operators.fact import DEFAULT_INGEST_CUTOFF
from shoplens.sources.raw import RawTables
from shoplens.sources.schemas import RAW_SCHEMAS

# References checked by the report: table -> [(column, target table, target column)].
REFERENCES = {
    "shop_orders": [("customer_id", "shop_customers", "customer_id")],
    "order_items": [("order_id", "shop_orders", "order_id"), ("product_id", "products", "product_id"),
                    ("seller_id", "sellers", "seller_id")],
    "order_payments": [("order_id", "shop_orders", "order_id")],
    "order_reviews": [("order_id", "shop_orders", "order_id")],
    "products": [("product_category_name", "category_names", "product_category_name")],
}


def _dangling(raw: RawTables, name: str) -> DataFrame:
    """Rows of ``name`` with at least one non-NULL reference that finds no row."""
    tables = dict(raw.items())
    df = tables[name]
    refs = REFERENCES.get(name, [])
    flagged = df
    missing = []
    for i, (col, target, tcol) in enumerate(refs):
        keys = tables[target].select(F.col(tcol).alias(f"_k{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        flagged = flagged.join(keys, flagged[col] == keys[f"_k{i}"], "left")
        missing.append(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull())
    broken = reduce(lambda a, b: a | b, missing)
    return flagged.agg(F.count_if(broken).alias("dangling"))


def ingest_quality_report(raw: RawTables, cutoff=DEFAULT_INGEST_CUTOFF) -> DataFrame:
    """One row per raw table: rows, exact repeats, NULL keys, dangling references, late orders."""
    parts = []
    for name, df in raw.items():
        first = RAW_SCHEMAS[name].fields[0].name
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(first).isNull()).alias("null_key"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        row = with_scalars(counts, distinct)
        if name == "shop_orders":
            late = df.filter(F.col(TS) >= ts_literal(cutoff)).agg(F.count_distinct("order_id").alias("after_cutoff"))
            row = with_scalars(row, late)
        else:
            row = row.withColumn("after_cutoff", F.lit(0))
        row = with_scalars(row, _dangling(raw, name)) if name in REFERENCES else row.withColumn("dangling", F.lit(0))
        row = row.select(
            F.lit(name).alias("table"),
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("repeated"),
            "null_key",
            F.col("dangling").cast("bigint"),
            F.col("after_cutoff").cast("bigint"),
        )
        parts.append(row)
    return reduce(DataFrame.unionByName, parts)


def simulated_order_flags(fact: DataFrame, seed: int = 42, cancel_rate: float = 0.10,
                          abandon_rate: float = 0.15) -> DataFrame:
    """Seeded per-row flags: cancelled (10%), cart abandoned (15%) and a 1-5 satisfaction score.

    Each value is a hash of the row key, the seed and the column name.
    """
    key = list(FACT_KEY)

    def u(name: str):
        return seeded_uniform(seed, F.lit(name), *key)

    return fact.select(
        *key,
        (u("is_cancelled_sim") < cancel_rate).cast("int").alias("is_cancelled_sim"),
        (u("is_cart_abandoned") < abandon_rate).cast("int").alias("is_cart_abandoned"),
        (F.floor(u("csat_score") * 5) + 1).cast("int").alias("csat_score"),
    )


# Reference SQL (DuckDB) of the report over the raw tables.
def _dangling_sql(name: str) -> str:
    refs = REFERENCES.get(name)
    if not refs:
        return "0"
    conds = " OR ".join(
        f"(t.{c} IS NOT NULL AND t.{c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL))" for c, tt, tc in refs
    )
    return f"(SELECT count(*) FROM {name} t WHERE {conds})"


INGEST_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated, "
    f"(SELECT count(*) FROM {name} WHERE {schema.fields[0].name} IS NULL) AS null_key, "
    f"CAST({_dangling_sql(name)} AS BIGINT) AS dangling, "
    + (
        "(SELECT count(DISTINCT order_id) FROM shop_orders WHERE order_purchase_timestamp >= "
        "TIMESTAMP '2018-08-01 00:00:00') AS after_cutoff"
        if name == "shop_orders"
        else "CAST(0 AS BIGINT) AS after_cutoff"
    )
    for name, schema in RAW_SCHEMAS.items()
)
