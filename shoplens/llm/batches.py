"""Run numpy code over the texts of a table without losing its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the struct column that carries a table's own columns past added ones of the same name.
ROW = "row"


def add_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    fields: str,
    text: str = "text",
    drop_text: bool = False,
) -> DataFrame:
    """Add columns computed from the text of each row, whole Arrow batches at a time.

    ``compute`` gets the text column of a batch and returns one array for each
    of ``fields`` (a DDL string). The result holds the rows of ``docs`` in the
    struct column ``row``, without the text if ``drop_text``, beside the new
    columns; names in ``docs`` therefore never clash with new names.
    """
    added = T.StructType.fromDDL(fields)
    kept = [f for f in docs.schema.fields if not (drop_text and f.name == text)]
    schema = T.StructType([T.StructField(ROW, T.StructType(kept)), *added.fields])
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            names = [f.name for f in batch.column(0).type]
            new = compute(columns[at])
            keep = [i for i in range(len(names)) if not (drop_text and i == at)]
            row = pa.StructArray.from_arrays([columns[i] for i in keep], names=[names[i] for i in keep])
            yield pa.RecordBatch.from_arrays([row, *new], names=[ROW, *added.names])

    return docs.select(F.struct("*").alias(ROW)).mapInArrow(run, schema)
