"""Schemas and keys for the input feeds and all stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOL = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
INSTANT = TimestampType()
WALL_CLOCK = TimestampNTZType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable column per keyword argument."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# A curve is the option chain of one underlying, on one trade date, for one expiry.
DAY_KEY = ("stocks_id", "c_date")
CURVE_KEY = (*DAY_KEY, "expiration_date")
STRIKE_KEY = (*CURVE_KEY, "k")
LEG_KEY = (*STRIKE_KEY, "side")
# Deduplication key: records that match on these columns are duplicates of the same quote.
QUOTE_KEY = (
    "c_date",
    "expiration_date",
    "option_symbol",
    "stocks_id",
    "price_strike",
    "call_put",
)
SYMBOL_DAY = ("symbol", "trade_date")

CURVE = columns(stocks_id=LONG, c_date=DATE, expiration_date=DATE)

# The options feed.
QUOTE_FIELDS = columns(
    CURVE,
    option_symbol=TEXT,
    price_strike=DOUBLE,
    call_put=TEXT,
    iv=DOUBLE,
    delta=DOUBLE,
    vega=DOUBLE,
    bid=DOUBLE,
    ask=DOUBLE,
    underlying_price=DOUBLE,
    dte=LONG,
)
QUOTES = columns(columns(ingest_seq=LONG, symbol=TEXT), QUOTE_FIELDS)
DELIVERED_QUOTES = columns(QUOTES, ingestion_id=LONG, received_at=INSTANT)
RESPONSES = columns(
    response_id=LONG,
    symbol=TEXT,
    side=TEXT,
    chunk_start=DATE,
    chunk_end=DATE,
    fetch_error=TEXT,
    body=TEXT,
    received_at=INSTANT,
)
RESPONSE_QUOTES = columns(
    columns(response_id=LONG, item_no=INT, symbol=TEXT), QUOTE_FIELDS
)
QUOTE_FILES = columns(
    file_id=LONG, symbol=TEXT, file_columns=ArrayType(columns(name=TEXT, type=TEXT))
)
QUOTE_FILE_CELL = columns(
    string_value=TEXT,
    bigint_value=LONG,
    double_value=DOUBLE,
    date_value=DATE,
    timestamp_value=INSTANT,
)
QUOTE_FILE_ROWS = columns(row_id=LONG, file_id=LONG, cells=ArrayType(QUOTE_FILE_CELL))
MERGED_QUOTES = columns(QUOTE_FIELDS, origin=TEXT)
LEDGER = columns(
    id=LONG,
    symbol=TEXT,
    start_date=TEXT,
    end_date=TEXT,
    dte_lo=INT,
    dte_hi=INT,
    abs_lo=DOUBLE,
    abs_hi=DOUBLE,
    nrows=LONG,
    bytes=LONG,
    status=TEXT,
    params=TEXT,
    created_at=INSTANT,
)

# The bar feed.
BARS = columns(
    ticker=TEXT,
    window_start=LONG,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    transactions=LONG,
)
# Maps bar columns to their abbreviated names in the vendor's short file layout.
SHORT_BAR_NAMES = {
    "window_start": "t",
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
    "transactions": "n",
}
BAR_CLOSES = columns(ticker=TEXT, window_start=LONG, close=DOUBLE)
DELIVERED_BARS = columns(BARS, source_file=TEXT)
LANDED_BARS = columns(columns(file_date=DATE), BARS)
BAR_FILES = columns(
    object_key=TEXT, header_line=TEXT, read_error=TEXT, modified_at=INSTANT
)
BAR_FILE_LINES = columns(line_id=LONG, object_key=TEXT, line_text=TEXT)
REJECTED_LINES = columns(file_date=DATE, object_key=TEXT, line_text=TEXT)
FILE_STATUS = columns(
    source_file=TEXT, file_date=DATE, status=TEXT, message=TEXT, is_late=BOOL
)

# Reference data for the feeds.
WATCHLIST = columns(symbol=TEXT, security_name=TEXT, sector=TEXT)
HOLIDAYS = columns(holiday_date=DATE, holiday_name=TEXT)
OUTPUT_LISTING = columns(file_name=TEXT, written_at=INSTANT)

# Curated tables.
LEGS = columns(
    CURVE,
    k=DOUBLE,
    side=TEXT,
    ingest_seq=LONG,
    iv=DOUBLE,
    delta=DOUBLE,
    vega=DOUBLE,
    bid=DOUBLE,
    ask=DOUBLE,
    s=DOUBLE,
    dte=DOUBLE,
)
PAIRS = columns(
    c_date=DATE,
    stocks_id=LONG,
    expiration_date=DATE,
    k=DOUBLE,
    s=DOUBLE,
    dte=DOUBLE,
    tau=DOUBLE,
    delta_c01=DOUBLE,
    iv_c=DOUBLE,
    iv_p=DOUBLE,
    vega_c=DOUBLE,
    vega_p=DOUBLE,
    width_lo=DOUBLE,
    ivol_mid=DOUBLE,
    half_spread_norm=DOUBLE,
    x=DOUBLE,
)
ATM = columns(
    CURVE,
    s=DOUBLE,
    tau=DOUBLE,
    k_below=DOUBLE,
    iv_below=DOUBLE,
    k_above=DOUBLE,
    iv_above=DOUBLE,
    iv_atm=DOUBLE,
)
SMILE_SLOPE = columns(CURVE, slope=DOUBLE)
CURVE_HEADERS = columns(CURVE, s=DOUBLE, tau=DOUBLE, iv_atm=DOUBLE, slope=DOUBLE)
ATM_PANEL = columns(
    CURVE, tau=DOUBLE, s=DOUBLE, iv_atm=DOUBLE, slope=DOUBLE, is_tight=BOOL
)
CHECK_RESULTS = columns(table_name=TEXT, rule=TEXT, n_rows=LONG, n_breaches=LONG)
MATURITIES = columns(
    c_date=DATE, stocks_id=LONG, iv_atm=DOUBLE, expiration_date=DATE, maturity_rank=INT
)
REALIZED_VOL = columns(
    symbol=TEXT,
    trade_date=DATE,
    k=INT,
    n_buckets=LONG,
    n_ret=LONG,
    rv=DOUBLE,
    sigma_daily=DOUBLE,
    sigma_annualized=DOUBLE,
)
REALIZED_VOL_BY_FILE = columns(columns(file_date=DATE), REALIZED_VOL)
LAST_CLOSES = columns(symbol=TEXT, trade_date=DATE, last_close=DOUBLE)
SESSION_SUMS = columns(
    LAST_CLOSES,
    k=INT,
    n_buckets=LONG,
    n_ret=LONG,
    sum_squares=DOUBLE,
    first_close=DOUBLE,
)
MINUTE_CLOSES = columns(symbol=TEXT, trade_date=DATE, clock_ms=INT, close=DOUBLE)
BUCKET_CLOSES = columns(
    symbol=TEXT,
    trade_date=DATE,
    t_bucket=WALL_CLOCK,
    last_epoch_ms=LONG,
    close_k=DOUBLE,
    n_bars=LONG,
)
ACTIVITY_RUNS = columns(
    symbol=TEXT, first_ms=LONG, last_ms=LONG, n_bars=LONG, end_date=DATE
)
LIVE_COVERAGE = columns(
    stocks_id=LONG, min_d=DATE, max_d=DATE, n=LONG, max_delay_days=INT
)
SIGNAL_SNAPSHOTS = columns(
    run_date=DATE,
    stocks_id=LONG,
    c_date=DATE,
    ticker=TEXT,
    iv=DOUBLE,
    rv_date=DATE,
    realized_vol=DOUBLE,
    spread=DOUBLE,
)
