"""String helpers for cleaning symbols and parsing dates from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from volmill.functions import ColumnOrName, to_column

# Spark would also accept the year 0000, which the patterns below reject.
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict YYYY-MM-DD format, or return null if it is malformed or invalid."""
    text = to_column(text)
    return F.when(text.rlike(rf"\A(?!0000){ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def extract_file_date(file_name: ColumnOrName) -> Column:
    """Parse the first YYYY-MM-DD match in a file name, or return null if it is missing or not a valid date."""
    return F.regexp_extract(
        file_name, f"(?=0000){ISO_DATE_PATTERN}|({ISO_DATE_PATTERN})", 1
    ).try_cast("date")
