"""Implied volatility curve queries, from option pairs to published tables, and their diagnostics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volmill.operators import curves, hedging, marks, pairs, strikes
from volmill.operators.calendar import whole_years
from volmill.plans import curve_build
from volmill.queries.bars import trading_days
from volmill.sources.datasets import load, table_path
from volmill.sources.scans import read_quotes
from volmill.sources.scratch import materialize
from volmill.sources.warehouse import Warehouse


def _load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "option_quotes")


def _build_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.option_pairs(_load_quotes(spark, data_dir))


def _write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    table = Warehouse.temporary(df.sparkSession).curve_table(table_name)
    table.replace(df)
    return table.read()


def _build_warehouse(quotes: DataFrame) -> Warehouse:
    warehouse = Warehouse.temporary(quotes.sparkSession)
    curve_build.build_curves(warehouse, quotes=quotes)
    return warehouse


def option_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete call and put per strike, cleaned but not yet paired or filtered for quality."""
    return pairs.first_legs(_load_quotes(spark, data_dir))


def option_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair calls and puts by strike, blend their volatilities by delta and apply the quality filters."""
    return _write_and_read_back("pairs", _build_pairs(spark, data_dir))


def atm_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute at-the-money volatility per underlying, trade date and expiry."""
    return _write_and_read_back("atm", curves.atm_vol(_build_pairs(spark, data_dir)))


def smile_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted points used to fit each slope, for plotting a smile or debugging a fit."""
    pairs_df = materialize(_build_pairs(spark, data_dir))
    return curves.relative_to_atm(
        curves.smile_points(pairs_df), materialize(curves.atm_vol(pairs_df))
    )


def smile_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each smile's slope near the money, giving more weight to strikes with tight spreads."""
    return _write_and_read_back(
        "smile_slope", curves.smile_slope(_build_pairs(spark, data_dir))
    )


def curve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each curve's spot, time to expiry, ATM volatility and slope in one scan, without writing tables."""
    return curves.headers_from_pairs(_build_pairs(spark, data_dir))


def build_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full curve build, write its four tables and return the curve headers."""
    quotes = read_quotes(spark, table_path(data_dir, "option_quotes"))
    return curve_build.build_curves(Warehouse.temporary(spark), quotes=quotes)


def rebuild_curves_year(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    first_build_at: datetime = datetime(2025, 2, 15, tzinfo=UTC),
) -> DataFrame:
    """Build curves as of ``first_build_at``, rebuild ``year`` from all quotes and return the headers."""
    quotes = _load_quotes(spark, data_dir)
    warehouse = _build_warehouse(quotes.where(F.col("received_at") < first_build_at))
    return curve_build.build_curves(warehouse, whole_years(year), quotes)


def upsert_late_curves(
    spark: SparkSession,
    data_dir: str,
    first_build_at: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Build curves as of ``first_build_at``, upsert those with late-arriving quotes and return the headers."""
    quotes = _load_quotes(spark, data_dir)
    is_late = F.col("received_at") >= first_build_at
    return curve_build.update_curves(
        _build_warehouse(quotes.where(~is_late)), quotes, quotes.where(is_late)
    )


def atm_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the signal panel, which holds every curve header with a flag for tight spreads."""
    return curve_build.publish_panel(
        Warehouse.temporary(spark), pairs=_build_pairs(spark, data_dir)
    )


def check_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and quality rule violations in the four curated tables and in unvalidated pairs."""
    quotes = _load_quotes(spark, data_dir)
    return curve_build.check_curves(_build_warehouse(quotes), quotes)


def curve_write_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and violation counts collected while writing the four tables, without rereading the tables."""
    return curve_build.read_write_audits(
        _build_warehouse(_load_quotes(spark, data_dir))
    )


def quote_rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stages at which each underlying's quotes are dropped while building pairs."""
    return curve_build.build_rejection_funnel(
        Warehouse.temporary(spark), _load_quotes(spark, data_dir)
    )


def reconstruct_smile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each curve at strikes from 80% to 120% of spot."""
    return curves.reconstruct_smile(curve_headers(spark, data_dir))


def atm_bracketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute at-the-money volatility only for curves that have a strike on each side of spot."""
    return curves.atm_bracketed(_build_pairs(spark, data_dir))


def rank_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pairs by distance from spot, separately for strikes below and above it."""
    return strikes.rank_strikes(_load_quotes(spark, data_dir))


def smile_fit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each curve header's fit error against the volatilities observed near the money."""
    pairs_df = materialize(_build_pairs(spark, data_dir))
    return strikes.smile_fit_errors(
        pairs_df, materialize(curves.headers_from_pairs(pairs_df))
    )


def parity_implied_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each expiry's forward price and discount factor from put-call parity."""
    return strikes.parity_implied_forward(_load_quotes(spark, data_dir))


def strike_arbitrage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose prices violate no-arbitrage conditions across adjacent strikes."""
    return strikes.strike_arbitrage_checks(_load_quotes(spark, data_dir))


def delta_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each smile's 25-delta risk reversal and butterfly, following market quoting convention."""
    return strikes.delta_skew(_load_quotes(spark, data_dir))


def model_free_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expiry's variance swap rate from its out-of-the-money option prices."""
    return strikes.model_free_variance(_load_quotes(spark, data_dir))


def delta_hedged_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option's delta-hedged P&L from one trading session to the next."""
    return hedging.delta_hedged_pnl(
        _load_quotes(spark, data_dir), trading_days(spark, data_dir)
    )


def mark_options_to_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each near-the-money option from its curve, and report its greeks and how cheap or rich its quote is."""
    legs = option_legs(spark, data_dir)
    return marks.mark_to_curve(
        legs, materialize(curves.headers_from_pairs(pairs.pair_legs(legs)))
    )
