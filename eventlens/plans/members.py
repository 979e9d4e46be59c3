"""The member CSV export: pick the profile fields of each member line and
shape them as messages for publishing.

Fields are separated by commas; a double-quoted field may hold commas, and
a doubled quote inside it stands for one quote.  Splitting happens on the
commas outside quotes (a regular expression evaluated in the JVM), so an
empty field stays an empty string and a field the line lacks is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import read_table

# Header line of the export; lines equal to it are skipped.
MEMBER_HEADER = "member_id,phone,name,registered_at,level,gender,city,channel,device,referrer,app_name"

# Output column and its 0-based field position in a member line.
PROFILE_FIELDS = {"member_id": 0, "phone": 1, "name": 2, "registered_at": 3, "level": 4, "app_name": 10}

# A comma followed by an even number of quotes up to the end of the line.
_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line as written (quotes still on)."""
    return F.split(line, _OUTSIDE_QUOTES_COMMA, -1)


def unquote(field: Column) -> Column:
    """Strip surrounding double quotes and undouble inner ones."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(field.rlike(r'(?s)^".*"\z'), inner).otherwise(field)


def parse_member_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Profile columns of each non-header line."""
    body = lines.where(F.col(line_col) != F.lit(MEMBER_HEADER)).withColumn("_f", csv_fields(F.col(line_col)))
    cols = [unquote(F.get(F.col("_f"), i)).alias(name) for name, i in PROFILE_FIELDS.items()]
    return body.select(*[c for c in lines.columns if c != line_col], *cols)


def member_profiles_publish(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per member line, ready to publish as a message."""
    return parse_member_lines(read_table(spark, base, "member_lines", ["line_no", "line"])).select(
        "line_no", *PROFILE_FIELDS
    )


def member_messages(profiles: DataFrame) -> DataFrame:
    """Topic messages: key ``member_id`` and the profile as a JSON value."""
    fields = [c for c in PROFILE_FIELDS]
    return profiles.select(
        F.col("member_id").alias("key"), F.to_json(F.struct(*fields)).alias("value")
    )
