"""JSON lines read strictly: each line gives either its typed values or its own text."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = r"\N"


def parse_lines(lines: DataFrame, fields: str, line: str = "line", missing: str = MISSING) -> DataFrame:
    """Values of JSON objects, one to a line, beside the other columns of ``lines``.

    ``fields`` declares names and types, as in ``"id BIGINT, name STRING"``. A line is
    broken if it is anything but one complete object, or if a value doesn't fit its type:
    ``broken_line`` then holds its exact text and all fields are NULL. For other lines
    ``broken_line`` is NULL. The text ``missing`` stands for NULL in a field of any type.
    Absent fields are NULL, and undeclared ones are ignored. A NULL line counts as an empty one.
    """
    text = F.coalesce(F.col(line), F.lit(""))
    marker = rf"(?<=[:,\[])(\s*){re.escape(json.dumps(missing))}(?=\s*[,\]}}])"
    # Spark's parser stops after the first complete value and ignores what follows. Inside
    # a list that goes on after it, anything left over on the line is an error too.
    whole = F.concat(F.lit('{"rows":['), F.regexp_replace(text, marker, "null"), F.lit('],"end":true}'))
    parsed = F.from_json(whole, f"rows ARRAY<STRUCT<{fields}>>, end BOOLEAN, error STRING",
                         {"columnNameOfCorruptRecord": "error", "allowSingleQuotes": "false"})
    row = F.get("parsed.rows", F.lit(0))
    sound = (F.col("parsed.error").isNull() & F.col("parsed.end").isNotNull()
             & (F.size("parsed.rows") == 1) & row.isNotNull())
    others = [F.col(f"others.{c}").alias(c) for c in lines.columns if c != line]
    kept = F.struct(*[c for c in lines.columns if c != line]) if others else F.lit(None)
    read = lines.select(kept.alias("others"), text.alias("text"), parsed.alias("parsed"))
    read = read.select("others", "text", F.when(sound, row).alias("row"))
    return read.select(*others, "row.*", F.when(F.col("row").isNull(), F.col("text")).alias("broken_line"))
