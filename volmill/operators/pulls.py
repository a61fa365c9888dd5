"""Extract option quotes for a pull: a symbol universe, date range, days-to-expiry range and delta band."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volmill.operators.calendar import date_chunks
from volmill.operators.gathering import gather_curves
from volmill.schemas import QUOTE_KEY


@dataclass(frozen=True)
class Pull:
    """Request parameters for the options feed. All bounds are inclusive, and ``delta`` is an absolute value."""

    start: date
    end: date
    dte: tuple[int, int] = (0, 30)
    delta: tuple[float, float] = (0.2, 0.5)

    def __post_init__(self):
        if (
            self.start > self.end
            or self.dte[0] > self.dte[1]
            or not 0 <= self.delta[0] <= self.delta[1]
        ):
            raise ValueError(
                f"Every range of a pull must run from low to high, and delta from 0 up: {self}"
            )

    @property
    def label(self) -> str:
        """An output name that uniquely identifies the pull's parameters."""
        dte = "-".join(map(str, self.dte))
        delta = "-".join(str(float(bound)) for bound in self.delta)
        return f"{self.start}_{self.end}_dte{dte}_delta{delta}"


def signed_delta_bounds(low: float, high: float) -> dict[str, tuple[float, float]]:
    """Convert an absolute delta band to signed bounds per side. Puts have negative deltas."""
    return {"C": (float(low), float(high)), "P": (-float(high), -float(low))}


def in_delta_band(low: float, high: float) -> Column:
    """Return a predicate matching 'C' and 'P' quotes whose delta is within their side's band."""
    call_in_band, put_in_band = (
        (F.col("call_put") == side) & F.col("delta").between(*band)
        for side, band in signed_delta_bounds(low, high).items()
    )
    return call_in_band | put_in_band


def filter_delta_band(quotes: DataFrame, low: float, high: float) -> DataFrame:
    """Filter quotes to the delta band. This is a no-op if the ``call_put`` or ``delta`` column is missing."""
    return (
        quotes.where(in_delta_band(low, high))
        if {"call_put", "delta"} <= set(quotes.columns)
        else quotes
    )


def filter_pull_bounds(quotes: DataFrame, pull: Pull) -> DataFrame:
    """Filter quotes to the pull's bounds, regardless of symbol. All predicates are pushed down to the scan."""
    in_range = quotes.where(
        F.col("c_date").between(pull.start, pull.end) & F.col("dte").between(*pull.dte)
    )
    return filter_delta_band(in_range, *pull.delta)


def extract_chain(quotes: DataFrame, universe: DataFrame, pull: Pull) -> DataFrame:
    """Return all quotes matching the pull's requests, including duplicates.

    The requests cover the pull's bounds without gaps or overlaps, so one filter and a semi-join replace a range join.
    """
    matched_quotes = filter_pull_bounds(quotes, pull).join(
        universe.select("symbol"), "symbol", "left_semi"
    )
    return matched_quotes.select(quotes.columns)


def extract_deduplicated_quotes(
    quotes: DataFrame,
    universe: DataFrame,
    pull: Pull,
    repartition: Callable[[DataFrame], DataFrame] = gather_curves,
) -> DataFrame:
    """Extract the pull's quotes, keeping the first ingested match per quote key and symbol.

    All string columns are grouping keys, so a per-column ``min_by`` runs as a hash aggregate and avoids a sort.
    """
    keys = [*QUOTE_KEY, "symbol"]
    first_values = [
        F.min_by(name, "ingest_seq").alias(name)
        for name in quotes.columns
        if name not in keys
    ]
    return (
        repartition(extract_chain(quotes, universe, pull))
        .groupBy(keys)
        .agg(*first_values)
        .select(quotes.columns)
    )


def extraction_grid(universe: DataFrame, pull: Pull, chunk_days: int = 31) -> DataFrame:
    """Expand the pull into vendor requests, one per symbol, date chunk and side."""
    side_params = [
        F.struct(
            F.lit(side).alias("side"),
            F.lit(pull.dte[0]).alias("dte_from"),
            F.lit(pull.dte[1]).alias("dte_to"),
            F.lit(low).alias("delta_from"),
            F.lit(high).alias("delta_to"),
        )
        for side, (low, high) in signed_delta_bounds(*pull.delta).items()
    ]
    ranges = universe.withColumns(
        {"start_date": F.lit(pull.start), "end_date": F.lit(pull.end)}
    )
    chunks = date_chunks(ranges, chunk_days)
    return chunks.select(
        "symbol", "chunk_start", "chunk_end", F.inline(F.array(*side_params))
    )


def count_quotes_per_request(
    quotes: DataFrame, universe: DataFrame, pull: Pull, chunk_days: int = 31
) -> DataFrame:
    """Return the extraction grid with ``n_quotes``, the number of quotes matching each request.

    A quote's chunk is derived from its date, so quotes are pre-aggregated and only the counts are joined.
    """
    grid = extraction_grid(universe, pull, chunk_days)
    chunk_start = F.date_sub(
        "c_date", F.datediff("c_date", F.lit(pull.start)) % chunk_days
    )
    counts = (
        filter_pull_bounds(quotes, pull)
        .groupBy(
            "symbol", chunk_start.alias("chunk_start"), F.col("call_put").alias("side")
        )
        .agg(F.count("*").alias("n_quotes"))
    )
    grid_with_counts = grid.join(
        counts, ["symbol", "chunk_start", "side"], "left"
    ).fillna({"n_quotes": 0})
    return grid_with_counts.select(*grid.columns, "n_quotes")
