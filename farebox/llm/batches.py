"""Running a Python function over whole texts, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts turned into Python strings at a time.
TEXTS_AT_ONCE = 256


def map_texts(rows: DataFrame, added: str, start: Callable[[], Callable[[list[str]], list[pa.Array]]], keep: bool = False) -> DataFrame:
    """Replace the column ``text`` of ``rows`` by the columns ``added`` (a DDL string), or add them if it is to ``keep``.

    ``start`` runs once for each task and returns the function that turns a list
    of texts, null ones as empty, into one Arrow array for each added column.
    """
    others = [c for c in rows.columns if keep or c != "text"]
    schema = StructType([*(rows.schema[c] for c in others), *StructType.fromDDL(added)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                made = work(part.column("text").fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *made], names=names)

    return rows.mapInArrow(run, schema)
