"""Column expressions for parsing CSV content stored in a string column.

Spark's CSV reader requires one schema for all files and provides no record numbers, whereas here
each file has its own header. These expressions parse the text inside the JVM. The regexes use
possessive quantifiers, so matching takes linear time and constant stack space for any field length.

Fields are comma-separated. A quoted field may contain commas, line breaks and doubled quotes. A record
ends at LF, CRLF or the end of the text. A leading byte order mark and empty lines are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_OPEN_FIELD = r'"(?:[^"]++|"")*+\z'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_OPEN_RECORD = rf"\A(?:(?!{_OPEN_FIELD}){_FIELD},)*+{_OPEN_FIELD}"
_NEXT_RECORD = rf"(?:\r?\n)*+{_RECORD}"
_NEXT_UNCOMMENTED_RECORD = rf"(?:\r?\n|#[^\n]*+)*+{_RECORD}"


def headings(content: Column, has_comments: Column) -> Column:
    """Return the header fields, or an empty array if there are no records. Only the first record is parsed."""
    text = _strip_bom(content)
    header = when(
        has_comments, regexp_extract(text, _NEXT_UNCOMMENTED_RECORD, 1)
    ).otherwise(regexp_extract(text, _NEXT_RECORD, 1))
    return when(header != "", transform(fields(header), unquote)).otherwise(array())


def extract_data_records(content: Column, has_comments: Column) -> Column:
    """Return the raw records after the header. If ``has_comments`` is true, skip lines starting with ``#``."""
    text = _strip_bom(content)
    records = when(
        has_comments, regexp_extract_all(text, lit(_NEXT_UNCOMMENTED_RECORD))
    ).otherwise(regexp_extract_all(text, lit(_NEXT_RECORD)))
    return coalesce(
        F.filter(records, lambda record, index: (index > 0) & (record != "")), array()
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a record's first line ends inside a quoted field."""
    return line.contains('"') & line.rlike(_OPEN_RECORD)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    matched_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return when(record.contains('"'), matched_fields).otherwise(split(record, ","))


def field_at(raw_fields: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if it is empty or missing."""
    return nullif(unquote(get(raw_fields, position - 1)), lit(""))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def _strip_bom(content: Column) -> Column:
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
