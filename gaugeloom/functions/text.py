"""Text cleaning, numeric parsing and CSV parsing. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import is_finite

WHITE_SPACE = " \t"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

INTEGER_PATTERN = r"[+-]?[0-9]++"
# Spark's cast is too permissive: it also accepts "NaN", "1.5d" and hexadecimal floats.
_NUMBER_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)
_CELL_PATTERN = r'((?:"(?:[^"]++|"")*+")?[^,]*+),'


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise_text(text: Column) -> Column:
    """Trim and lowercase text for comparing header names and kinds."""
    return F.lower(trim_whitespace(text))


def default_if_empty(text: Column, default: Column | str) -> Column:
    """Replace null or empty text with ``default``."""
    return F.when(text != "", text).otherwise(default)


def strip_byte_order_mark(line_text: Column, line_no: Column) -> Column:
    """Strip a leading byte order mark (BOM) from the first line of a file, leaving other lines unchanged."""
    has_bom = (line_no == 1) & line_text.startswith(BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(line_text, F.lit(2))).otherwise(line_text)


def is_number(text: Column) -> Column:
    """Return whether text is a finite decimal number, with optional sign, exponent and padding."""
    return text.rlike(_NUMBER_PATTERN) & is_finite(text.try_cast("double"))


def to_number(text: Column) -> Column:
    """Parse text as a double, or return null if it fails ``is_number``."""
    return F.when(is_number(text), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, or return null if it is malformed or overflows 64 bits."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("long"))


def to_count(text: Column) -> Column:
    """Parse a number and truncate it toward zero to an int, or return null on overflow."""
    return to_number(text).try_cast("int")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, keeping the quotes to avoid the cost of unquoting unused cells.

    Spark's CSV reader requires one schema for all files, but each export has its own header.
    """
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_split).otherwise(F.split(line, ","))


def unquoted(raw_cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV cell and unescape its doubled quotes."""
    content = F.substr(raw_cell, F.lit(2), F.length(raw_cell) - 2)
    is_quoted = raw_cell.startswith('"') & raw_cell.endswith('"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        raw_cell
    )


def get_cell(cells: Column, index: Column) -> Column:
    """Return the unquoted cell at a zero-based index: empty if out of bounds, null if ``index`` is null."""
    return F.when(
        index.isNotNull(), F.coalesce(unquoted(F.get(cells, index)), F.lit(""))
    )


def header_names(line: Column) -> Column:
    """Parse a CSV header line into normalised column names."""
    return F.transform(
        split_cells(line), lambda raw_cell: normalise_text(unquoted(raw_cell))
    )


def find_column_index(column_names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in a header, or null if it is missing."""
    position_from_end = F.array_position(F.reverse(column_names), F.lit(name))
    return F.when(position_from_end > 0, F.size(column_names) - position_from_end).cast(
        "int"
    )


def find_first_column(column_names: Column, candidates: tuple[str, ...]) -> Column:
    """Return the first of ``candidates`` that appears in a header."""
    return F.get(F.array_intersect(F.lit(list(candidates)), column_names), 0)
