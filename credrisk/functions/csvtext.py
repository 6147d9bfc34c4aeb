"""Splitting one line of comma-separated text into fields, JVM-side.

A field is either a double-quoted run that may hold commas and doubled quotes
(recognised only when it ends at a comma or the end of the line), or any run
of non-comma characters.  Splitting is total: joining the raw fields with
commas gives back the line.
"""

from pyspark.sql import Column, functions as F

# Possessive quantifiers: the matcher walks runs of characters instead of
# recursing once per character, so very long quoted fields are safe.
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"$'


def raw_fields(line: Column) -> Column:
    """ARRAY<STRING> of the raw fields of a line (quotes still in place)."""
    return F.regexp_extract_all(line, F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Text of a field: enclosing quotes removed and doubled quotes undone."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(_QUOTED), F.regexp_replace(inner, '""', '"')).otherwise(field)


def fields(line: Column) -> Column:
    """ARRAY<STRING> of the unquoted field texts of a line."""
    return F.transform(raw_fields(line), unquote)
