"""Text expressions: keyword tokens, word splitting and share remarks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that is not a Unicode letter or decimal digit separates tokens.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}]+"


def keyword_tokens(text: Column) -> Column:
    """Lower-cased tokens cut at every character that is not a letter or digit; no empties."""
    return F.filter(F.split(F.lower(text), TOKEN_SEPARATOR), lambda t: t != "")


# The Unicode White_Space characters other than the ASCII space: tab, line feed, vertical
# tab, form feed, carriage return, next line, no-break space, ogham space mark, the spaces
# U+2000-U+200A, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
OTHER_WHITESPACE = ("\t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
                    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def whitespace_words(text: Column) -> Column:
    """Pieces of ``text`` between Unicode whitespace characters (empty pieces included).

    Every whitespace character is first mapped to a space with ``translate``, so
    the split is on one literal character rather than a Unicode character class.
    Callers drop the empty pieces after exploding (outside any lambda, so the
    filter stays in generated code).
    """
    return F.split(F.translate(text, OTHER_WHITESPACE, " " * len(OTHER_WHITESPACE)), " ")


def share_remark(parts: Column, total: Column, top: int = 2) -> Column:
    """``'A 21%,B 13%,other 66%'``: the ``top`` largest parts with truncated percentages.

    ``parts`` is an array of ``struct(name, n)``; ordering is ``n`` descending,
    then name ascending. ``other`` (100 minus the shown percentages) follows only
    when there are more than ``top`` parts.
    """
    ordered = F.array_sort(F.transform(parts, lambda p: F.struct(
        (-p.getField("n")).alias("neg"), p.getField("name").alias("name"), p.getField("n").alias("n"))))
    shown = F.slice(ordered, 1, top)

    def pct(p):
        return F.floor(p.getField("n") * F.lit(100) / total).cast("bigint")

    texts = F.transform(shown, lambda p: F.concat(p.getField("name"), F.lit(" "), pct(p).cast("string"), F.lit("%")))
    rest = F.lit(100) - F.aggregate(shown, F.lit(0).cast("bigint"), lambda acc, p: acc + pct(p))
    other = F.when(F.size(ordered) > top, F.concat(F.lit(",other "), rest.cast("string"), F.lit("%"))).otherwise(
        F.lit(""))
    return F.concat(F.array_join(texts, ","), other)
