"""Parse the options vendor's raw JSON responses into typed quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from volmill.functions.numeric import finite_or_null, parse_long
from volmill.functions.text import parse_iso_date
from volmill.operators.dedup import dedup_quotes
from volmill.operators.open_columns import field_map
from volmill.operators.pulls import filter_delta_band, in_delta_band
from volmill.schemas import DATE, DOUBLE, LONG, QUOTE_FIELDS, TEXT

REQUEST_COLUMNS = ("symbol", "side", "chunk_start", "chunk_end")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
STRING_MARKER = "'"


def _with_items(responses: DataFrame) -> DataFrame:
    """Parse the body's JSON objects into ``items`` and add a failure ``reason``, which is null for valid responses.

    Spark's JSON functions ignore trailing content after the first value. To detect it, the body is wrapped in
    an outer array, which is well formed and has the expected length only if there is no trailing content.

    Values are parsed as strings so that nested content cannot invalidate the response. To distinguish "1" from 1,
    every JSON string, including field names, is prefixed with ``STRING_MARKER`` before parsing.
    """
    body, wrapped = F.col("body"), F.col("wrapped")
    marked_body = F.regexp_replace(body, JSON_STRING, f'"{STRING_MARKER}$1"')
    parsed = F.from_json(
        F.concat(F.lit("["), marked_body, F.lit(",[]]")),
        "array<array<map<string,string>>>",
        STRICT_JSON,
    )
    n_values = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    items = F.when(F.array_size(wrapped) == 2, F.get(wrapped, 0))
    reason = (
        F.when(
            F.isnotnull("fetch_error"), F.concat(F.lit("fetch_error: "), "fetch_error")
        )
        .when(body.isNull() | (F.col("n_values") == 0), "empty_body")
        .when(
            ~F.col("n_values").eqNullSafe(1) | (F.array_size(wrapped) == 1),
            "malformed_json",
        )
        .when(items.isNull() | F.exists(items, F.isnull), "not_an_array_of_objects")
    )
    return responses.withColumns({"wrapped": parsed, "n_values": n_values}).withColumns(
        {"items": items, "reason": reason}
    )


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value, with strings prefixed by ``STRING_MARKER``, to ``data_type``. Type mismatches become null."""
    if data_type == LONG:
        return parse_long(value)
    if data_type == DOUBLE:
        # Numbers that overflow a double are parsed as a quoted infinity.
        return F.replace(value, F.lit('"')).try_cast(DOUBLE)
    text = F.when(value.startswith(STRING_MARKER), F.substr(value, F.lit(2)))
    return parse_iso_date(F.substring(text, 1, 10)) if data_type == DATE else text


def _explode_items(responses: DataFrame) -> DataFrame:
    metadata_cols = ["response_id", *REQUEST_COLUMNS, "reason"]
    valid_items = F.when(F.isnull("reason"), F.col("items"))
    items = _with_items(responses).select(
        *metadata_cols, F.posexplode_outer(valid_items).alias("position", "item")
    )
    return items.selectExpr(*metadata_cols, "position + 1 AS item_no", "item")


def _with_fields(items: DataFrame, entries: Column) -> DataFrame:
    def build_field_struct(value: Column) -> Column:
        unmarked = F.regexp_replace(value, f'"{STRING_MARKER}{JSON_STRING[1:]}', '"$1"')
        text = F.coalesce(_cast_json_value(value, TEXT), unmarked)
        number = finite_or_null(_cast_json_value(value, DOUBLE))
        return F.struct(
            text.alias("text"),
            number.alias("number"),
            value.startswith(STRING_MARKER).alias("is_quoted"),
        )

    names = F.expr("transform(own.key, name -> lower(substr(name, 2)))")
    values = F.transform("own.value", build_field_struct)
    parsed = items.withColumn("own", entries).withColumns(
        {"names": names, "values": values}
    )
    return parsed.withColumn("fields", field_map(F.col("names"), F.col("values"))).drop(
        "own"
    )


def parse_responses(responses: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Return one typed row per object in each valid response, and one row with a ``reason`` per invalid response.

    Field names are case-insensitive, and an invalid field becomes null without affecting the rest of the row.
    ``item_no`` is the object's 1-based position, or null if the response yields no objects. ``keep_unknown`` adds the
    unknown ``fields``, as in ``parse_response_fields``, and the presence flags ``has_delta`` and ``has_call_put``.
    """
    # ``find_in_set`` on a comma-separated string is many times faster than an array search.
    names = F.expr(
        "lower(array_join(transform(map_keys(item), name -> replace(name, ',', ';')), ','))"
    )
    entries = _explode_items(responses).withColumns(
        {"names": names, "values": F.map_values("item")}
    )
    positions = {
        name: F.find_in_set(F.lit(STRING_MARKER + name), "names")
        for name in QUOTE_FIELDS.names
    }
    extracted = entries.withColumns(
        {name: F.get("values", position - 1) for name, position in positions.items()}
    )
    typed = extracted.withColumns(
        {
            field.name: _cast_json_value(F.col(field.name), field.dataType)
            for field in QUOTE_FIELDS
        }
    )
    if keep_unknown:
        known_keys = [STRING_MARKER + name for name in positions]
        unknown_entries = F.filter(
            F.map_entries("item"), lambda entry: ~F.lower(entry["key"]).isin(known_keys)
        )
        presence_flags = {
            f"has_{name}": positions[name] > 0 for name in ("delta", "call_put")
        }
        typed = _with_fields(typed.withColumns(presence_flags), unknown_entries)
    return typed.drop("item", "names", "values")


def parse_response_fields(responses: DataFrame) -> DataFrame:
    """Parse like ``parse_responses``, but return all top-level fields in a ``fields`` map instead of typed columns.

    Each entry holds ``text`` (JSON for nested values), ``number`` (null unless the value is a finite number) and
    ``is_quoted`` (whether the value is a JSON string).
    """
    return _with_fields(_explode_items(responses), F.map_entries("item")).drop(
        "item", "names", "values"
    )


def get_typed_field(name: str, data_type: DataType) -> Column:
    """Extract an entry of ``fields`` as a typed column, using the same casting rules as the known fields."""
    field = F.col("fields")[name]
    return _cast_json_value(
        F.concat(
            F.when(field["is_quoted"], STRING_MARKER).otherwise(""), field["text"]
        ),
        data_type,
    ).alias(name)


def deduplicate_and_filter_objects(
    objects: DataFrame, delta_band: tuple[float, float]
) -> DataFrame:
    """Keep the first occurrence of each quote per symbol, then filter to the delta band.

    Expects objects parsed with ``keep_unknown``. A symbol is exempt from the filter if the vendor never sent its
    delta or never sent its side, since it cannot be checked.
    """
    output_cols = ["response_id", "item_no", "symbol", *QUOTE_FIELDS.names, "fields"]
    deduplicated = dedup_quotes(
        objects.select(output_cols).withColumn("fields", F.map_entries("fields")),
        output_cols[:2],
        ["symbol"],
    )
    exemptions = objects.groupBy("symbol").agg(
        F.expr("NOT (any(has_delta) AND any(has_call_put)) AS is_exempt")
    )
    filtered = deduplicated.join(exemptions.where("is_exempt"), "symbol", "left").where(
        F.col("is_exempt") | in_delta_band(*delta_band)
    )
    return filtered.withColumn("fields", F.map_from_entries("fields")).select(
        output_cols
    )


def deduplicate_and_filter_quotes(
    quotes: DataFrame, delta_band: tuple[float, float]
) -> DataFrame:
    """Keep the first fetched occurrence of each quote, then filter to the requested delta band.

    A quote whose first occurrence is outside the band is dropped even if a later duplicate is inside it.
    """
    return filter_delta_band(
        dedup_quotes(quotes, ("response_id", "item_no")), *delta_band
    )


def failed_requests(responses: DataFrame) -> DataFrame:
    """Return the requests that never got a valid response, with their attempt count and latest failure reason."""
    attempts = (
        _with_items(responses)
        .groupBy(*REQUEST_COLUMNS)
        .agg(
            F.count("*").alias("n_attempts"),
            F.count("reason").alias("n_failures"),
            F.max_by("reason", "response_id").alias("last_reason"),
        )
    )
    return attempts.where("n_failures = n_attempts").drop("n_failures")
