"""Recover events from malformed log lines that can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.operators.parsing import (
    FIELD_COUNT,
    parse_log_lines,
    get_rejected_lines,
    parse_valid_events,
)
from lessontrail.schema import EVENT_FIELDS, EVENT_KEY_COLUMNS, NUMERIC_FIELDS
from lessontrail.sources.scratch import materialize

# Match two lines concatenated without a newline, and a line with a trailing tag such as retry=1.
_FIELDS_BEFORE_TIME_PATTERN = rf"(?:[^\t]*\t){{{FIELD_COUNT - 1}}}"
_CONCATENATED_LINES_PATTERN = rf"\A({_FIELDS_BEFORE_TIME_PATTERN}[0-9]{{10}})({_FIELDS_BEFORE_TIME_PATTERN}[^\t]+)\t*\z"
_TAGGED_LINE_PATTERN = rf"\A({_FIELDS_BEFORE_TIME_PATTERN}[^\t]*)\t[a-z_]+=[^\t]*\t*\z"

# Match a number with optional padding or decimals, and a timestamp in epoch milliseconds.
_LENIENT_NUMBER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z"
_EPOCH_MILLIS_PATTERN = r"\A([0-9]{10})[0-9]{3}\z"

_NUMERIC_FIELD_INDEXES = [
    index for index, name in enumerate(EVENT_FIELDS) if name in NUMERIC_FIELDS
]
_TIME_FIELD_INDEXES = [
    index for index, name in enumerate(EVENT_FIELDS) if name.endswith("_time")
]


def recover_damaged_lines(log_lines: DataFrame, output: str) -> DataFrame:
    """Repair malformed log lines where possible and write them to a new folder in log format.

    Splits concatenated lines after the first line's event time, strips trailing tags, removes
    padding and decimals from numbers, and converts milliseconds to seconds. No values are imputed
    or guessed. Load ``output`` like any other log to backfill the missing events.

    Returns one row per recovered line with its ``log_file``, event key and ``damage`` type:
    ``joined_lines``, ``trailing_tag`` or ``number_format``.
    """
    line = F.col("line")
    rejects = materialize(
        get_rejected_lines(parse_log_lines(log_lines.select("log_file", "line")))
    )
    error_type = F.when(line.rlike(_TAGGED_LINE_PATTERN), "trailing_tag").otherwise(
        "number_format"
    )
    untagged_line = F.regexp_replace(line, _TAGGED_LINE_PATTERN, "$1")
    repaired = (
        rejects.filter(~line.rlike(_CONCATENATED_LINES_PATTERN))
        .select("log_file", error_type.alias("damage"), untagged_line.alias("line"))
        .unionByName(
            _split_concatenated_lines(
                rejects.filter(line.rlike(_CONCATENATED_LINES_PATTERN)),
                parse_valid_events(log_lines),
            )
        )
        .withColumn(
            "line",
            F.concat_ws("\t", F.transform(F.split(line, "\t"), _normalize_field)),
        )
    )
    recovered = materialize(parse_log_lines(repaired).filter(F.col("reason").isNull()))
    recovered.select("line").write.text(output)
    return recovered.select("log_file", "damage", *EVENT_KEY_COLUMNS)


def _split_concatenated_lines(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Split each concatenated line into its two original lines.

    Three digits after the first line's ten-digit timestamp are ambiguous: they may be milliseconds
    or the start of the next ``uid``. In that case, the second line is kept only if exactly one
    candidate matches a ``uid`` in ``events``.
    """
    first_line, remainder = (
        F.regexp_extract("line", _CONCATENATED_LINES_PATTERN, group) for group in (1, 2)
    )
    candidates = {"whole": remainder, "shortened": F.substr(remainder, F.lit(4))}
    known_users = events.select("uid").distinct()
    for name, candidate in candidates.items():
        uid_matches = F.substring_index(candidate, "\t", 1) == F.col(name)
        lines = lines.join(known_users.toDF(name), uid_matches, "left")
    whole_matches, shortened_matches = (F.col(name).isNotNull() for name in candidates)
    second_line = F.when(
        ~remainder.rlike(r"\A[0-9]{3}") | (whole_matches & ~shortened_matches),
        remainder,
    ).when(shortened_matches & ~whole_matches, candidates["shortened"])
    split_lines = F.explode(F.array_compact(F.array(first_line, second_line)))
    return lines.select(
        "log_file", F.lit("joined_lines").alias("damage"), split_lines.alias("line")
    )


def _normalize_field(text: Column, place: Column) -> Column:
    number = F.regexp_replace(text, _LENIENT_NUMBER_PATTERN, "$1")
    return (
        F.when(
            place.isin(_TIME_FIELD_INDEXES),
            F.regexp_replace(number, _EPOCH_MILLIS_PATTERN, "$1"),
        )
        .when(place.isin(_NUMERIC_FIELD_INDEXES), number)
        .otherwise(text)
    )
