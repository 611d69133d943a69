"""A skew-resistant many-to-one join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pressbox.operators.columns import drop_nulls


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame to a lookup table with one row per key. Null keys never match.

    No broadcast is forced: Spark broadcasts the lookup if its measured size is small, and otherwise splits
    the skewed keys of ``df`` across several tasks. Skew handling only applies to a join directly above two
    shuffles, but a lookup is usually aggregated on the join key, and a plain join would reuse that shuffle.
    Null-safe equality hashes differently, which gives the join its own shuffles.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    aliased_lookup = drop_nulls(lookup, *key).withColumnsRenamed(key_aliases)
    return df.join(aliased_lookup, join_condition, how).drop(*key_aliases.values())
