"""Shared fixtures for document DataFrames."""

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemgauge.scratch import materialize
from tests.llm.texts import EDGE_CASE_ROWS

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CLASHING_COLUMNS = (
    "row score Kept id_order text_hash node path pieces found candidates words spans tree toxic "
    "n_words n_tokens token_ids count position gram a.b `"
).split()


@pytest.fixture(scope="session")
def documents(table: Callable) -> Callable[[Sequence], DataFrame]:
    """Return a DataFrame factory that takes ``(doc_id, text)`` pairs, or texts numbered from 0."""

    def create_df(rows: Sequence) -> DataFrame:
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return table("doc_id long, text string", pairs)

    return create_df


@pytest.fixture(scope="session")
def odd_documents(documents: Callable) -> DataFrame:
    """Materialize ``EDGE_CASE_ROWS`` in several files, with null metadata and colliding columns."""
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in metadata_types.items()
    }
    return materialize(
        documents(EDGE_CASE_ROWS)
        .withColumns(null_columns | extra_columns)
        .repartition(3)
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents: DataFrame) -> DataFrame:
    """Materialize an empty DataFrame with the same schema as ``odd_documents``."""
    return materialize(odd_documents.limit(0))
