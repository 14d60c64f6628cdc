"""Parse delimited lines into typed events, for both batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.days import SITE_TIMEZONE, is_epoch_second, local_day
from lessontrail.functions.text import mask_phone, parse_strict_integer
from lessontrail.operators.columns import with_pushdown_barrier
from lessontrail.schema import EVENT_FIELDS, NUMERIC_FIELDS

FIELD_COUNT = len(EVENT_FIELDS)

# Rejection reasons.
NO_LINE = "no_line"
WRONG_FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each tab-separated ``line``, adding event fields and validation columns.

    Trailing tabs are ignored, and nothing else is trimmed. The validation columns are
    ``field_count``, ``reason`` (null for a valid line) and ``bad_field``. Unparseable numbers
    become null; malformed lines never fail the job.
    """
    # Trimming costs as much as splitting, and few lines need it.
    line = F.col("line")
    tokens = F.split(
        F.when(line.endswith("\t"), F.rtrim(line, F.lit("\t"))).otherwise(line), "\t"
    )
    field_exprs = {
        name: f"get(pieces, {index})" for index, name in enumerate(EVENT_FIELDS)
    }
    parsed = _cast_and_validate(
        lines, tokens, field_exprs, F.col("field_count") == FIELD_COUNT
    )
    is_bad_time = F.col("reason").isNull() & ~is_epoch_second(F.col("event_time"))
    return parsed.withColumns(
        {
            "reason": F.when(is_bad_time, BAD_TIME).otherwise(F.col("reason")),
            "bad_field": F.when(is_bad_time, "event_time").otherwise(
                F.col("bad_field")
            ),
        }
    )


def parse_day_file_lines(lines: DataFrame) -> DataFrame:
    """Parse unquoted comma-separated lines into the same columns as ``parse_log_lines``.

    ``username`` is the only free-text field, so later fields are indexed from the end of the
    line and any extra commas are treated as part of the username.
    """
    field_exprs = {
        name: f"try_element_at(pieces, {index - FIELD_COUNT})"
        for index, name in enumerate(EVENT_FIELDS)
    }
    username_token_count = f"greatest(size(pieces) - {FIELD_COUNT - 1}, 0)"
    field_exprs["uid"] = "get(pieces, 0)"
    field_exprs["username"] = (
        f"concat_ws(',', slice(pieces, 2, {username_token_count}))"
    )
    return _cast_and_validate(
        lines, F.split("line", ","), field_exprs, F.col("field_count") >= FIELD_COUNT
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid events, without the raw line or validation columns."""
    return parsed.filter("reason IS NULL").drop(
        "line", "reason", "field_count", "bad_field"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines, with validation columns but without event fields."""
    return parsed.filter("reason IS NOT NULL").drop(*EVENT_FIELDS)


def nullify_valid_lines(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null on valid rows, roughly halving their size."""
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def parse_valid_events(lines: DataFrame, *event_keys: str) -> DataFrame:
    """Parse log lines and return the valid events, optionally filtered by event key."""
    if not event_keys:
        return accepted(parse_log_lines(lines))
    candidates = lines.filter(_may_have_event_key(*event_keys))
    return accepted(parse_log_lines(candidates)).filter(
        F.col("event_key").isin(*event_keys)
    )


def parse_lines_for_event(lines: DataFrame, event_key: str) -> DataFrame:
    """Parse only lines that may have this event key; other rows are kept with null fields."""
    candidate_line = F.when(_may_have_event_key(event_key), F.col("line"))
    return parse_log_lines(lines.withColumn("line", candidate_line))


def is_complete_event_line(event_key: str) -> Column:
    """Check that a parsed line has all fields and this event key, ignoring numeric validity."""
    return (F.col("field_count") == FIELD_COUNT) & (F.col("event_key") == event_key)


def with_event_day(events: DataFrame, timezone: str = SITE_TIMEZONE) -> DataFrame:
    """Add ``dt``, the local day of ``event_time``."""
    return events.withColumn("dt", local_day(F.col("event_time"), timezone))


def prepare_for_storage(events: DataFrame, timezone: str = SITE_TIMEZONE) -> DataFrame:
    """Mask the phone number and add ``dt``, as required for all stored events."""
    return with_event_day(events, timezone).withColumn(
        "phone", mask_phone(F.col("phone"))
    )


def _may_have_event_key(*event_keys: str) -> Column:
    """Build a cheap prefilter on the raw ``line`` to skip parsing most other events."""
    condition = F.lit(False)
    for event_key in event_keys:
        condition |= F.col("line").contains(f"\t{event_key}\t")
    return condition


def _cast_and_validate(
    lines: DataFrame,
    tokens: Column,
    field_exprs: Mapping[str, str],
    is_complete: Column,
) -> DataFrame:
    """Add the typed event fields and validation columns.

    ``tokens`` splits the line, ``field_exprs`` maps each field to the SQL that extracts it from
    the tokens, and ``is_complete`` checks that the field count is valid.
    """
    tokenized = with_pushdown_barrier(lines, tokens.alias("pieces"))
    numeric_columns = [
        parse_strict_integer(field_exprs[name], EVENT_FIELDS[name]).alias(name)
        for name in NUMERIC_FIELDS
    ]
    fields = [
        name if name in NUMERIC_FIELDS else f"{field_exprs[name]} AS {name}"
        for name in EVENT_FIELDS
    ]
    typed = with_pushdown_barrier(tokenized, *numeric_columns).selectExpr(
        *lines.columns, *fields, "size(pieces) AS field_count"
    )
    cases = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in NUMERIC_FIELDS)
    bad_field = F.expr(f"CASE {cases} END")
    reason = (
        F.when(F.col("line").isNull(), NO_LINE)
        .when(~is_complete, WRONG_FIELD_COUNT)
        .when(bad_field.isNotNull(), BAD_NUMBER)
    )
    return typed.withColumns(
        {"reason": reason, "bad_field": F.when(is_complete, bad_field)}
    )
