"""Connected components of accounts linked by shared holders and devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.features.static import holder_or_null
from ledgersift.operators.components import connected_components
from ledgersift.operators.lookup import lookup_join
from ledgersift.schema import DEVICE_COLUMNS, HOLDER, KEY, LABEL
from ledgersift.sources.scratch import checkpoint


def linked_account_features(accounts: DataFrame) -> DataFrame:
    """Return each account's group ID, group size and count of other positive group members.

    Accounts are linked transitively by a shared holder or a shared device with no null fields.
    Each shared holder or device is represented by a hub node, its minimum account key. An account
    therefore adds at most one edge, between its two hubs, however many accounts share them.
    """
    base_df = checkpoint(
        accounts.select(KEY, LABEL, holder_or_null().alias(HOLDER), *DEVICE_COLUMNS)
    )
    with_hubs = base_df
    for hub_column, join_keys in {"a": [HOLDER], "b": list(DEVICE_COLUMNS)}.items():
        hubs = (
            base_df.dropna(subset=join_keys)
            .groupBy(*join_keys)
            .agg(F.when(F.count("*") > 1, F.min(KEY)).alias(hub_column))
            .dropna(subset=[hub_column])
        )
        with_hubs = lookup_join(with_hubs, hubs, join_keys)
    with_hubs = checkpoint(with_hubs.select(KEY, LABEL, "a", "b"))

    components = connected_components(with_hubs.select("a", "b"))
    members = lookup_join(
        with_hubs.withColumn("node", F.coalesce("a", "b")), components, ["node"]
    )
    members = members.withColumn("component", F.coalesce("component", "node"))

    is_positive = F.col(LABEL).eqNullSafe(1).cast("long")
    group_stats = (
        members.dropna(subset=["component"])
        .groupBy("component")
        .agg(
            F.min(KEY).alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum(is_positive).alias("n_positive"),
        )
    )
    return lookup_join(members, group_stats, ["component"]).select(
        KEY,
        F.coalesce("group_id", KEY).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("n_positive") - is_positive, F.lit(0)).alias(
            "n_other_positive"
        ),
    )
