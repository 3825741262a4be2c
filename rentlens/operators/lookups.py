"""A lookup join that handles skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from rentlens.sources.scratch import is_broadcastable, materialize

# Number of most frequent keys to broadcast. Any remaining key then accounts for at most
# 1 / MAX_HOT_KEYS of the matched rows.
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    uses: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join a materialized lookup table that has one row per ``key``.

    ``uses`` names the lookup column holding each key's row count. A small lookup table is
    broadcast in full. Otherwise only the hot keys are broadcast, so their rows avoid a shuffle,
    and ``df`` is read twice.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    hot_lookup = broadcast(
        materialize(lookup_df.orderBy(desc(uses), key).limit(hot_keys))
    )
    non_hot_df = df.join(hot_lookup, key, "left_anti").join(lookup_df, key, "left")
    return df.join(hot_lookup, key).unionByName(non_hot_df)
