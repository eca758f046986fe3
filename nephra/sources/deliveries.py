"""Parse incremental lab result deliveries: CSV files that arrive as numbered text lines, one record per line.

Malformed input never raises an error. Every line after the header is either accepted or given a rejection reason.
Fields are parsed with a regex because Spark's CSV reader silently repairs stray quotes and short rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    col,
    concat,
    expr,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from nephra.functions.parsing import (
    parse_identifier,
    parse_number,
    parse_time_to_the_second,
)
from nephra.operators.joins import join_lookup

_PARSERS = {
    "labevent_id": parse_identifier,
    "subject_id": parse_identifier,
    "hadm_id": parse_identifier,
    "itemid": parse_identifier,
    "charttime": parse_time_to_the_second,
    "valuenum": parse_number,
    "comments": lambda text: text,
}
RESULT_COLUMNS = tuple(_PARSERS)

# Sort key for the versions of a lab result; greater values indicate a later version.
VERSION_COLUMNS = ("received_at", "file_id", "line_no")

# Matches one quoted or unquoted field. Possessive quantifiers prevent a stack overflow on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _split_raw_fields(line_col: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quote is unclosed or misplaced."""
    terminated_line = concat(line_col, lit(","))
    return when(
        regexp_replace(terminated_line, rf"\G{_FIELD_PATTERN},", "") == "",
        regexp_extract_all(terminated_line, lit(rf"\G({_FIELD_PATTERN}),")),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column count (``width``) and result column ``positions`` for each file with a valid header."""
    required_names = lit(list(RESULT_COLUMNS))
    header_names = col("names")
    return (
        lines_df.filter("line_no = 1")
        .withColumn("names", transform(_split_raw_fields("line_text"), _unquote_field))
        .filter(
            array_sort(F.filter(header_names, lambda name: name.isin(*RESULT_COLUMNS)))
            == array_sort(required_names)
        )
        .select(
            "file_id",
            size(header_names).alias("width"),
            transform(
                required_names,
                lambda name: array_position(header_names, name).cast("int"),
            ).alias("positions"),
        )
    )


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed columns and set ``reason`` to the first failed check, or null if valid.

    The rejection reasons are ``header``, ``shape``, ``id``, ``time`` and ``number``.
    """
    text_columns = {
        f"{name}_text": _unquote_field(try_element_at("fields", col("positions")[i]))
        for i, name in enumerate(RESULT_COLUMNS)
    }
    typed_columns = {
        name: parse(col(f"{name}_text")) for name, parse in _PARSERS.items()
    }
    reason_sql = """CASE
        WHEN width IS NULL THEN 'header'
        WHEN NOT array_size(fields) <=> width THEN 'shape'
        WHEN labevent_id IS NULL OR subject_id IS NULL OR itemid IS NULL
            OR (hadm_id IS NULL AND hadm_id_text IS NOT NULL) THEN 'id'
        WHEN charttime IS NULL THEN 'time'
        WHEN valuenum IS NULL AND valuenum_text IS NOT NULL THEN 'number'
    END"""
    records_df = lines_df.filter("line_no > 1").withColumn(
        "fields", _split_raw_fields("line_text")
    )
    return (
        join_lookup(records_df, _parse_headers(lines_df), ["file_id"], "left")
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .select(
            *VERSION_COLUMNS,
            "line_text",
            *RESULT_COLUMNS,
            expr(reason_sql).alias("reason"),
        )
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").select(
        *VERSION_COLUMNS, *RESULT_COLUMNS
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )


def get_latest_versions(versions_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each lab result, plus any ``aggregates`` computed over all its versions.

    Rows with null version columns, such as those from the original export, are treated as the oldest.
    """
    payload = struct(*RESULT_COLUMNS[1:], *VERSION_COLUMNS)
    latest_df = versions_df.groupBy("labevent_id").agg(
        max_by(payload, struct(*VERSION_COLUMNS)).alias("latest"), *aggregates
    )
    return latest_df.select("labevent_id", "latest.*", *latest_df.columns[2:])
