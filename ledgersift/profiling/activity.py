"""Transaction reports: monthly flows, amounts, active accounts and uncategorised word counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.operators.reshape import with_columns_no_pushdown
from ledgersift.operators.spread import repartition_by_input_size
from ledgersift.preprocessing.aggregates import flow_measures
from ledgersift.schema import KEY, OTHER_CATEGORY
from ledgersift.sources.scratch import checkpoint

ALL = "all"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's non-null values, including empty strings, into an HLL sketch."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), SKETCH_BITS
    )


def monthly_category_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts, distinct accounts and amounts by month and category.

    Subtotals are labelled ``all``. A distinct count in a cube would shuffle four copies of the
    input, so one row per account is flagged for each month, each category and overall. The cube
    then only has to sum a small pre-aggregated table.
    """
    sum_cols = ["n_transactions", "total_credit", "total_debit", "gross_volume"]
    month = F.col("month")
    # The order of these entries must match the cube's grouping IDs.
    row_numbers = {
        "per_cell": F.lit(1),
        "per_month": F.row_number().over(
            Window.partitionBy(KEY, "month").orderBy("tx_category")
        ),
        "per_category": F.row_number().over(
            Window.partitionBy(KEY, "tx_category").orderBy(month)
        ),
        "overall": F.row_number().over(
            Window.partitionBy(KEY).orderBy("tx_category", month)
        ),
    }
    grouped = transactions.groupBy(
        KEY, F.trunc("fecoper", "month").alias("month"), "tx_category"
    )
    account_totals = grouped.agg(
        *flow_measures(), F.sum(F.abs("efecbruto")).alias("gross_volume")
    )
    monthly_totals = (
        repartition_by_input_size(account_totals, KEY)
        .withColumns(row_numbers)
        .groupBy("month", "tx_category")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in sum_cols),
            *(
                F.expr(f"count({KEY}) FILTER (WHERE {name} = 1) AS {name}")
                for name in row_numbers
            ),
        )
    )
    n_transactions, *amount_sums = (
        F.expr(f"sum({name}) AS {name}") for name in sum_cols
    )
    n_accounts = F.array(*map(F.sum, row_numbers))[F.grouping_id().cast("int")]
    return (
        monthly_totals.cube("month", "tx_category")
        .agg(n_transactions, n_accounts.alias("n_accounts"), *amount_sums)
        .withColumn("month", month.cast("string").substr(1, len("YYYY-MM")))
        .fillna(ALL, ["month", "tx_category"])
    )


def amount_profile(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles and distinct description counts, per category and overall."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        F.abs("efecbruto"), list(levels.values()), QUANTILE_ACCURACY
    )
    return (
        transactions.rollup("tx_category")
        .agg(
            F.count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(levels)),
            F.hll_sketch_estimate(_distinct_sketch("desmovefec")).alias(
                "n_descriptions"
            ),
        )
        .fillna(ALL, ["tx_category"])
    )


def active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active accounts per month, over a rolling three months and to date.

    Transactions are first aggregated to one sketch per calendar month, so the unpartitioned
    window only processes one row per month.
    """
    month_window = Window.orderBy(F.year("month") * 12 + F.month("month"))
    windows = {
        "active_month": month_window.rangeBetween(0, 0),
        "active_3_months": month_window.rangeBetween(-2, 0),
        "active_to_date": month_window,
    }
    return (
        transactions.filter(F.col(KEY).isNotNull())
        .groupBy(F.trunc("fecoper", "month").alias("month"))
        .agg(
            F.count("*").alias("n_transactions"), _distinct_sketch(KEY).alias("sketch")
        )
        .withColumns(
            {
                name: F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))
                for name, window in windows.items()
            }
        )
        .drop("sketch")
    )


def uncategorized_words(
    transactions: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the words that occur in at least ``min_share`` of uncategorised transactions.

    Counts are exact. A frequent-items sketch would be cheaper, but its error grows with
    description length, which is unbounded.
    """
    uncategorized = with_columns_no_pushdown(
        transactions, {"is_other": F.col("tx_category") == OTHER_CATEGORY}
    ).filter("is_other")
    # The leading space adds an empty token to every row, so that token's count is the row total.
    words = F.array_distinct(
        F.split(F.concat_ws(" ", F.lit(""), F.upper("desmovefec")), " ")
    )
    word_counts = checkpoint(
        uncategorized.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_rows"))
    )
    total = word_counts.select(F.max("n_rows")).scalar()
    return word_counts.withColumn("n_total", total).filter(
        (F.col("word") != "") & (F.col("n_rows") >= min_share * F.col("n_total"))
    )
