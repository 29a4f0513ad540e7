"""Helpers for parsing CSV lines and JSON payloads whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = rf'({_QUOTED_FIELD_PREFIX}"|[^,]*+),'
# A quote is special only at the start of a field.
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!")[^,]*+)'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted string fields.

    ``from_csv`` requires a fixed column count and treats empty and missing fields alike. Validation must
    distinguish them, so here an empty field yields an empty string and a short line yields a shorter array.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def ends_in_quoted_field(text: Column) -> Column:
    """Check whether a partial CSV record ends inside a quoted field."""
    return text.contains('"') & text.rlike(
        rf"\A(?:{_FIELD}[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z"
    )


def is_complete_record(text: Column) -> Column:
    """Check that every quoted field is closed and has no characters after its closing quote."""
    return text.rlike(rf"\A(?:{_FIELD},)*+{_FIELD}\z")


def payload_keys(col_name: str) -> Column:
    """Return the payload's top-level keys, or null if it is not a complete JSON object."""
    return F.json_object_keys(F.col(col_name).cast("string"))


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(cell)
