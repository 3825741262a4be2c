"""A salted join against a rules table that handles skew from hot keys such as ``com``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rentlens.operators.lookups import MAX_HOT_KEYS
from rentlens.sources.scratch import is_broadcastable, materialize

ROWS_PER_SALT = 2**20


def join_rules(
    rows: DataFrame, probe_key: str, rules: DataFrame, key: str, fits: Column, how: str
) -> DataFrame:
    """Inner or left join ``rows`` to materialized ``rules`` on ``probe_key == key`` and ``fits``.

    A small rules table is broadcast. Otherwise hot keys are salted: their rows are distributed
    across tasks by row hash, and any matching rules are replicated for every salt value.
    """
    condition = (col(probe_key) == col(key)) & fits
    if is_broadcastable(rules):
        return rows.join(broadcast(rules), condition, how)
    key_counts = (
        rows.groupBy(col(probe_key).alias("_hot"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
    )
    top_keys = key_counts.orderBy(desc("count"), "_hot").limit(MAX_HOT_KEYS)
    required_salts = ceil(col("count") / ROWS_PER_SALT)
    hot_keys = materialize(top_keys.select("_hot", required_salts.alias("_salts")))

    def add_salt(df: DataFrame, join_key: str, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), col(join_key).eqNullSafe(col("_hot")), "left"
        )
        return joined.select(*df.columns, salt.alias(f"_{join_key}_salt"))

    n_salts = coalesce("_salts", lit(1))
    salted_rows = add_salt(rows, probe_key, pmod(xxhash64(*rows.columns), n_salts))
    salted_rules = add_salt(rules, key, explode(sequence(lit(0), n_salts - 1)))
    same_salt = col(f"_{probe_key}_salt") == col(f"_{key}_salt")
    return salted_rows.join(salted_rules, condition & same_salt, how).select(
        *rows.columns, *rules.columns
    )
