"""Web-server access logs in common or combined format.

A line is parsed only when it matches the whole pattern; its nine fields keep their quotes,
brackets and '-' as written. Referer and agent are present together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# host ident user [time] "request" status size ["referer" "agent"], each field as written.
_FIRST_SEVEN = ('([^ ]*)', '([^ ]*)', '([^ ]*)', r'(-|\[[^\]]*\])', '([^ "]*|"[^"]*")', '(-|[0-9]*)', '(-|[0-9]*)')
ACCESS_LOG_PATTERN = '^' + ' '.join(_FIRST_SEVEN) + r'(?: ([^ "]*|".*") ([^ "]*|".*"))?\z'

# The same pattern with the space that opens the optional pair captured as group 8, so that
# a present-but-empty referer can be told from an absent one. Referer and agent move to 9, 10.
MARKED_ACCESS_LOG_PATTERN = ACCESS_LOG_PATTERN.replace('(?: (', '(?:( )(')

FIELDS = ("host", "identity", "user", "time", "request", "status", "size", "referer", "agent")


def parse_access_log(lines: DataFrame, value: str = "value", keep_value: bool = True) -> DataFrame:
    """The nine text fields of each line; all NULL when the line does not match in full.

    A matching line can be read in one way only, so each of the first seven fields is taken by the start of the
    pattern, up to the end of that field."""
    v = F.col(value)
    matched = v.rlike(MARKED_ACCESS_LOG_PATTERN)
    has_pair = F.regexp_extract(v, MARKED_ACCESS_LOG_PATTERN, 8) == F.lit(" ")
    cols = []
    for i, name in enumerate(FIELDS, start=1):
        if i <= 7:
            start = '^' + ' '.join(_FIRST_SEVEN[:i]) + r'(?: |\z)'
            field = F.when(matched, F.regexp_extract(v, start, i))
        else:
            field = F.when(matched & has_pair, F.regexp_extract(v, MARKED_ACCESS_LOG_PATTERN, i + 1))
        cols.append(field.alias(name))
    front = [v.alias("value")] if keep_value else []
    return lines.select(*front, *cols)


def format_access_log(parsed: DataFrame) -> DataFrame:
    """Parsed records back into log lines: seven fields joined by spaces, then referer and agent
    when present. Records that did not parse give no line."""
    seven = F.concat_ws(" ", *[F.col(f) for f in FIELDS[:7]])
    pair = F.concat(F.lit(" "), F.col("referer"), F.lit(" "), F.col("agent"))
    return (parsed.where(F.col("host").isNotNull())
            .select(F.when(F.col("referer").isNotNull(), F.concat(seven, pair))
                    .otherwise(seven).alias("value")))
