"""Helpers shared by the text operators: words, label folds, per-row Python maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoverline.session import ship_package

#: ASCII white space; every other character belongs to a word.
WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Texts that a worker holds as Python objects at a time.
TEXTS = 256


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn from; null ids are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def some_texts(column: pa.Array) -> Iterator[list]:
    """The column's texts, ``TEXTS`` at a time."""
    for start in range(0, len(column), TEXTS):
        yield column.slice(start, TEXTS).to_pylist()


def map_texts(df: DataFrame, function: Callable[[list], dict[str, list]],
              schema: str, text: str = "text") -> DataFrame:
    """Compute columns from each whole text in Arrow batches.

    ``function`` gets up to ``TEXTS`` texts at a time (null for a missing one) and
    returns the new columns, which ``schema`` names with their types. The other
    columns of ``df`` are passed on; the text is dropped.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c != text]
    fields = [f"`{name}` {kind}" for name, kind in df.select(*kept).dtypes]
    types = {field.name: field.type for field in to_arrow_schema(StructType.fromDDL(schema))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {name: [] for name in types}
            for texts in some_texts(batch.column(text)):
                for name, values in function(texts).items():
                    made[name] += values
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(made[n], kind) for n, kind in types.items()],
                names=[*kept, *types])

    return df.mapInArrow(run, ", ".join([*fields, schema]))

