"""Epoch-second text to timestamps.

Submit times arrive as whole epoch seconds written as digits. They become a
``TIMESTAMP_NTZ`` holding the UTC wall clock, so the stored value does not
depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"\A-?[0-9]+\z"
_EPOCH_START = "1970-01-01 00:00:00"


def strict_epoch_seconds(text: Column | str) -> Column:
    """Parse epoch-second text as a BIGINT; NULL stays NULL, anything else aborts.

    Only an optional minus sign followed by ASCII digits is accepted. A value
    that is not an integer, or one too large for BIGINT, raises an error so a
    load stops instead of turning bad input into NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = text.try_cast("bigint")
    return (F.when(text.isNull(), F.lit(None).cast("bigint"))
            .when(text.rlike(_INTEGER_TEXT) & parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("epoch seconds is not an integer: "), text))
                       .cast("bigint")))


def epoch_text_to_utc(text: Column | str) -> Column:
    """Epoch-second text -> ``TIMESTAMP_NTZ`` of the UTC wall clock (NULL for NULL).

    Adds the seconds to 1970-01-01 00:00:00 as a zone-less timestamp, so no
    session-zone conversion takes place.
    """
    return seconds_to_utc(strict_epoch_seconds(text))


def seconds_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds as a number -> ``TIMESTAMP_NTZ`` of the UTC wall clock."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH_START).cast("timestamp_ntz"))


def epoch_is_integer(text: Column | str) -> Column:
    """True when the text is an optional minus sign followed by digits only."""
    text = F.col(text) if isinstance(text, str) else text
    return text.rlike(_INTEGER_TEXT)
