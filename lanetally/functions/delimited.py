"""Split a report stored in a single string column into lines, cells and CSV records.

Spark's CSV reader requires files, and ``from_csv`` requires a single record with a known schema.
Neither can number the records of a downloaded body or report the field count of each record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack on any input.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_WITH_CR_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
_RECORD_WITH_CR_PATTERN = (
    rf"(?!\r?(?:\n|\z)){_FIELD_WITH_CR_PATTERN}(?:,{_FIELD_WITH_CR_PATTERN})*+"
)


def split_lines(body: Column | str, footer: int = 0) -> Column:
    """Split on LF or CRLF, dropping ``footer`` lines counted back from the last non-empty line."""
    text = F.replace(body, F.lit("\r\n"), F.lit("\n"))
    if not footer:
        return F.split(text, "\n")
    lines = F.split(F.regexp_extract(text, r"(?s)^.*[^\n]", 0), "\n")
    return F.slice(lines, 1, F.greatest(F.array_size(lines) - footer, F.lit(0)))


def split_tsv_line(line: Column | str) -> Column:
    return F.split(line, "\t")


def split_csv_records(body: Column | str) -> Column:
    """Split a CSV body into raw records, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0)


def lines_to_csv_records(lines: Column | str) -> Column:
    """Like ``split_csv_records``, but for an array of lines. Records keep their trailing CR."""
    return F.regexp_extract_all(
        F.array_join(lines, "\n"), F.lit(_RECORD_WITH_CR_PATTERN), 0
    )


def parse_csv_header(body: Column | str) -> Column:
    """Return the fields of the first record."""
    return csv_fields(F.regexp_extract(body, _RECORD_PATTERN, 0))


def csv_fields(record: Column | str) -> Column:
    """Split a raw CSV record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    has_quote = F.contains(record, F.lit('"'))
    return F.when(has_quote, F.transform(raw_fields, _unquote_field)).otherwise(
        F.split(record, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field. Only a quote at the
    start of a field opens one, so mid-field quotes such as inch marks are ignored."""
    return line.rlike(
        rf'^(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def get_cell_by_header(
    cells: Column | str, header: Column | str, column_name: Column | str
) -> Column:
    """Return the cell for the first ``column_name`` in ``header``, or null if it is missing."""
    return F.get(cells, (F.array_position(header, column_name) - 1).cast("int"))


def _unquote_field(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
