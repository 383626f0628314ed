"""CSV serialization and parsing for report rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field (with quotes escaped by doubling) or an unquoted field.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'


def format_report_record() -> Column:
    """Format a report row as a CSV record without a trailing newline.

    The name is quoted only if it is empty or contains a comma, a quote or a line break.
    """
    name = F.col("user_name")
    quoted_name = F.concat(
        F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.concat_ws(
        ",",
        F.when((name == "") | name.rlike('[,"\r\n]'), quoted_name).otherwise(name),
        F.col("lessons_completed").cast("string"),
        F.col("completion_date").cast("string"),
    )


def parse_report_record(record: Column) -> dict[str, Column]:
    """Parse a CSV record into report columns. Malformed fields become null.

    Only the name can contain commas, so the other two fields are split off from the right.
    """
    tail = F.substring_index(record, ",", -2)
    raw_name = F.left(record, F.length(record) - F.length(tail) - 1)
    unquoted_name = F.replace(
        F.substr(raw_name, F.lit(2), F.length(raw_name) - 2), F.lit('""'), F.lit('"')
    )
    user_name = F.when(record.startswith('"'), unquoted_name).otherwise(raw_name)
    return {
        "user_name": F.when(
            (tail != record) & raw_name.rlike(rf"\A{FIELD_PATTERN}\z"), user_name
        ),
        "lessons_completed": F.substring_index(tail, ",", 1).try_cast("bigint"),
        "completion_date": F.substring_index(tail, ",", -1).try_cast("date"),
    }
