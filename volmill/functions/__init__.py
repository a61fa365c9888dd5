"""Column expressions that use built-in Spark functions and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def exactly(name: str) -> Column:
    """Reference a column by its literal name, quoting it to handle dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
