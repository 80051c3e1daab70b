"""Parse and format CSV records in string columns. Unlike `from_csv`, the parser detects malformed quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes doubled, or does not start with a quote. Possessive quantifiers keep
# matching linear in time and prevent stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_record(line: Column) -> Column:
    """Split a record into fields, keeping quotes. Return null for an unclosed quote or text after a closing quote."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def has_missing_field(line: Column, num_fields: int) -> Column:
    """Check whether any of the first `num_fields` fields is missing or empty, even if later quoting is malformed."""
    return line.rlike(rf'\A(?:{_FIELD},){{0,{num_fields - 1}}}(?:"")?(?:,|\z)') | (
        F.regexp_count(line, F.lit(",")) < num_fields - 1
    )


def get_field_value(fields: Column, index: int) -> Column:
    """Return the unquoted field at `index` of a `split_record` result, or an empty string if it is missing."""
    field = F.coalesce(F.get(fields, index), F.lit(""))
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def format_record(*values: Column) -> Column:
    """Format a CSV record. Nulls become empty fields; only values with a comma, quote or line break are quoted."""

    def format_field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, values))
