"""Words as numbers, for operators that compare runs of words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BREAKS = r"[\x00-/:-@\[-`{-\x7f]+"


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words in order: runs of anything but ASCII white space and
    punctuation, in lower case. Null and wordless texts give an empty array."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))
