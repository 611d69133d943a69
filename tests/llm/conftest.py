"""Document DataFrame fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.functions import lit

from pressbox.runtime import create_small_df

# Names that the operators use for their own intermediate and output columns.
CLASHING_NAMES = "text_hash key digest start length item group quality kept path blob payload bucket a.b".split()


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory for multi-partition DataFrames with extra ``CLASHING_NAMES`` columns, some of them null."""

    def create_corpus(rows, schema="doc_id long, text string", partitions=3):
        extra_columns = {
            name: lit(None if len(name) % 2 else name).cast("string")
            for name in CLASHING_NAMES
        }
        return (
            create_small_df(spark, list(rows), schema)
            .withColumns(extra_columns)
            .repartition(partitions)
        )

    return create_corpus
