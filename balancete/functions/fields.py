"""Field parsing for delimited records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'


def split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into an array of unquoted fields.

    A double-quoted field may contain the delimiter, line breaks and escaped (doubled) quotes.
    Quotes anywhere else are literal. Unlike ``from_csv``, this does not require a fixed field
    count, and it distinguishes an empty trailing field from a missing one.
    """
    # Java splits on a single, optionally escaped, character without compiling a regex.
    sep = delimiter if delimiter.isalnum() else f"\\{delimiter}"
    simple_field = rf'(?:"[^"{sep}]*+"|[^"{sep}]*+)'
    is_simple = record.rlike(rf"\A{simple_field}(?:{sep}{simple_field})*+\z")
    any_field = rf'((?:"{_QUOTED_TEXT}")?+[^{sep}]*+){sep}'
    fields = regexp_extract_all(concat(record, lit(delimiter)), lit(any_field), 1)
    return (
        when(~record.contains('"'), split(record, sep))
        .when(is_simple, split(replace(record, lit('"')), sep))
        .otherwise(transform(fields, _unquote_field))
    )


def _unquote_field(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)"({_QUOTED_TEXT})"(.*+)', i) for i in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
