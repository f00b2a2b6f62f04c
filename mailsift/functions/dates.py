"""Mail date headers to timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 5322 date without the weekday, e.g. "5 Jan 2019 07:47:52 -0800".
RFC_DATE_PATTERN = "d MMM yyyy HH:mm:ss Z"
# The same with a zone name, e.g. "5 Jan 2019 15:47:52 GMT".
NAMED_ZONE_PATTERN = "d MMM yyyy HH:mm:ss z"


def parse_mail_date(value: Column) -> Column:
    """Timestamp of a ``Date`` header value, NULL when it cannot be read.

    Accepts the mail form ``Sat, 5 Jan 2019 07:47:52 -0800 (PST)`` (weekday and
    zone comment ignored, the offset applied) and ISO 8601 text such as
    ``2019-01-05T04:29:07Z``; a time without a date is NULL.  Surrounding white space, including a CR left by
    first-match parsing of CRLF text, is ignored.
    """
    text = F.regexp_replace(F.regexp_replace(value, r"^\s+|\s+$", ""), r"\s*\([^)]*\)$", "")
    without_weekday = F.regexp_replace(text, r"^[A-Za-z]{3},\s*", "")
    # A named zone is only taken as one if an offset does not fit.
    dated = F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}"), text)
    return F.coalesce(F.try_to_timestamp(without_weekday, F.lit(RFC_DATE_PATTERN)),
                      F.try_to_timestamp(without_weekday, F.lit(NAMED_ZONE_PATTERN)), F.try_to_timestamp(dated))
