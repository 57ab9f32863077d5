"""Shared operator utilities: document columns, document keys and size-bounded Arrow batching."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemgauge.llm.arrays import sizes_to_offsets

# A document is identified by its id and text. These two non-null columns are its join key and sort
# key: documents are ordered by id, nulls last, with ties broken by the text hash.
KEY_COLUMNS = ("id_order", "text_hash")

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

Columns = Sequence[np.ndarray | pa.Array]

_MAX_ID = 2**63 - 1


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast the column to string, repair invalid UTF-8 and replace null with an empty string."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def key_columns() -> list[Column]:
    """Return expressions that compute ``KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id_order"),
        F.xxhash64(F.col("text").cast("string"), doc_id.isNull()).alias("text_hash"),
    ]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``."""
    return docs.select("doc_id", sanitize_text().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``KEY_COLUMNS`` and the sanitized ``text``."""
    return docs.select("doc_id", *key_columns(), sanitize_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and nest all input columns in a ``row`` struct to avoid collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``size`` bytes or elements in ``column``.

    A row that exceeds the limit is yielded on its own.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            max_rows = (
                np.searchsorted(offsets, offsets[start] + size, "right") - 1 - start
            )
            count = int(np.clip(max_rows, 1, CHUNK_ROWS))
            yield batch.slice(start, count)
            start += count


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``column`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the columns it yields to ``output_schema``."""
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def map_column(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    output_schema: str,
    column: str = "text",
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``column`` with the ``output_schema`` columns that ``func`` computes per chunk."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, column, chunk_size):
            yield [*chunk.select(passthrough_names).columns, *func(chunk[column])]

    return map_batches(
        df,
        process_batches,
        StructType([*passthrough_fields, *StructType.fromDDL(output_schema)]),
    )


def filter_texts(
    docs: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, which is evaluated per chunk.

    Only the text column is sent to the Python workers.
    """

    def compute_mask(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch([texts], names=["text"])], size=chunk_size
        )
        return pa.array(np.concatenate([predicate(chunk["text"]) for chunk in chunks]))

    return docs.filter(F.arrow_udf(compute_mask, "boolean")(sanitize_text()))


def map_groups(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
) -> DataFrame:
    """Repartition by a numeric ``column`` and apply ``func`` to batches of complete groups.

    The caller must bound the group size. Unlike ``applyInArrow``, this has no per-group overhead.
    """
    partitioned_df = df.repartition(column).sortWithinPartitions(column)
    return map_batches(
        partitioned_df,
        lambda batches: map(func, rebatch_by_group(batches, column)),
        output_schema,
    )
