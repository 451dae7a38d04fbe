"""DuckDB SQL fragments shared by the ``*_sql`` modules. Arguments and return values are SQL expressions."""

LINE_CONTENT_SQL = "CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:] ELSE line_text END"


def trim_sql(text: str) -> str:
    """Trim leading and trailing spaces and tabs."""
    return f"trim({text}, ' ' || chr(9))"


def number(text: str) -> str:
    """Parse a decimal number as a double, returning null if it is invalid or non-finite."""
    value = f"try_cast({trim_sql(text)} AS DOUBLE)"
    pattern = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def parse_integer_sql(text: str) -> str:
    """Parse an optionally signed integer as a bigint, returning null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def split_tokens_sql(text: str) -> str:
    """Split text on spaces and tabs into a list of tokens."""
    return rf"regexp_extract_all({text}, '[^ \t]+')"


def split_csv_sql(text: str) -> str:
    """Split a CSV line into a list of fields, unquoting any quoted values."""
    return f"""list_transform(
        regexp_extract_all({text} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""
