"""Cross-sectional trading signals and signal backtesting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volmill.operators.order_statistics import with_rank
from volmill.schemas import DAY_KEY, STRIKE_KEY
from volmill.sources.scratch import materialize

STRADDLE_DAYS = 30
N_GROUPS = 5


def implied_correlation(tenor_vols: DataFrame, index_id: int) -> DataFrame:
    """Per day and tenor, the one correlation at which all other underlyings, equally weighted, match the index.

    It needs the index and two members, and is not clamped, so a value above 1 shows an index that is quoted rich.
    """
    is_index = F.col("stocks_id") == index_id
    member_iv = F.when(~is_index, F.col("iv"))
    baskets = tenor_vols.groupBy("c_date", "tenor_days").agg(
        F.count(member_iv).alias("n_members"),
        F.sum(member_iv).alias("total"),
        F.sum(member_iv * member_iv).alias("own"),
        F.max(F.when(is_index, F.col("iv"))).alias("index_iv"),
    )
    return baskets.where("n_members >= 2 AND index_iv IS NOT NULL").selectExpr(
        "c_date",
        "tenor_days",
        "n_members",
        "total / n_members AS member_iv",
        "index_iv",
        "(pow(n_members * index_iv, 2) - own) / (total * total - own) AS implied_corr",
    )


def atm_straddles(pairs: DataFrame, target_dte: int = STRADDLE_DAYS) -> DataFrame:
    """Select the expiry nearest ``target_dte`` and strike nearest spot per underlying and day; ties take the lower."""
    distance = f"abs(datediff(expiration_date, c_date) - {target_dte:d})"
    nearest = pairs.groupBy(*DAY_KEY).agg(
        F.expr(f"min(struct({distance}, expiration_date, abs(k - s), k)) AS best")
    )
    return nearest.select(*DAY_KEY, "best.expiration_date", "best.k")


def backtest_signal(
    signal: DataFrame, pairs: DataFrame, hedged_pnl: DataFrame
) -> DataFrame:
    """Bucket each day's underlyings into quintiles by ``spread`` and compute straddle returns per quintile.

    A straddle's return is the hedged P&L of its two legs divided by their price. Positions and quintiles are assigned
    before returns are joined, so a position that cannot be sold in the next session still counts, with a null return.
    """
    positions = materialize(
        signal.where("spread IS NOT NULL").join(atm_straddles(pairs), list(DAY_KEY))
    )
    ranked = with_rank(positions, ["c_date"], "spread", F.col("stocks_id"))
    # The counts have one row per date, so they are small enough to broadcast.
    ranked_with_counts = ranked.join(
        F.broadcast(positions.groupBy("c_date").count()), "c_date"
    )
    returns = hedged_pnl.groupBy(*STRIKE_KEY).agg(
        F.expr("IF(count(*) = 2, sum(pnl) / sum(mid), NULL) AS gain")
    )
    quintiles = (
        ranked_with_counts.join(returns, list(STRIKE_KEY), "left")
        .groupBy(
            "c_date", F.expr(f"int({N_GROUPS}L * (rank - 1) div count + 1) AS quintile")
        )
        .agg(
            F.count("*").alias("n_positions"),
            F.avg("spread").alias("mean_spread"),
            F.count("gain").alias("n_priced"),
            F.avg("gain").alias("mean_return"),
        )
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("c_date")
    return quintiles.withColumn(
        "cum_return",
        F.sum(F.coalesce("mean_return", F.lit(0.0))).over(cumulative_window),
    )
