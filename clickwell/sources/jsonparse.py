"""Parsing JSON text exactly once per row.

When a filter on parsed fields sits above the projection that parses, Catalyst
pushes the filter down and inlines the parse into each predicate; with its JSON
schema pruning, every referenced field then becomes a separate parse of the same
text. Placing the parse behind a one-element generator keeps it a single step:
predicates on the parsed fields stay above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, col: str, schema: str, alias: str) -> DataFrame:
    """``df`` plus the struct parsed from ``col`` under ``alias``: null for malformed text, and unless the text is one object and no more."""
    # The parser stops after the first value. In an array, all of the text has to parse up to the null that is put behind it.
    listed = F.from_json(F.concat(F.lit("["), F.col(col), F.lit(",null]")), f"array<struct<{schema}>>", {"allowSingleQuotes": "false"})
    only = F.transform(F.array(listed), lambda x: F.when((F.size(x) == 2) & F.get(x, F.lit(1)).isNull(), F.get(x, F.lit(0))))
    return df.select("*", F.explode(only).alias(alias))
