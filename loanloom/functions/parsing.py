"""Parse raw feed strings into dates, numbers, flags and IDs. Unparseable input returns null instead of raising."""

from pyspark.sql.types import DataType, FractionalType

from loanloom.functions.sql import string_literal_list

# The only delete flag values that mark a row as deleted.
TRUE_FLAGS = ("1", "true", "True", "t", "T")

_YEAR = r"(?!0000)\d{4}"
_DATE_FIELDS = {"YYYY": _YEAR, "MM": r"\d\d?", "DD": r"\d\d?"}


def _parse_date_parts(date_str: str, pattern: str, field_exprs: dict[str, str]) -> str:
    """Build a midnight timestamp from ``field_exprs``, or return null if ``date_str`` does not match the pattern.

    Substrings are cheaper than capture groups. Non-matching input skips the cast, where each failure costs an exception.
    """
    iso_date = (
        f"concat_ws('-', {', '.join(field_exprs[field] for field in _DATE_FIELDS)})"
    )
    return rf"cast(try_cast(if({date_str} RLIKE r'(?s)\A{pattern}\z', {iso_date}, NULL) AS date) AS timestamp_ntz)"


def parse_date(value: str, date_format: str) -> str:
    """Parse a date in a format such as ``MM/DD/YYYY``, allowing surrounding spaces and single-digit days and months."""
    separator = "/" if "/" in date_format else "-"
    fields = date_format.split(separator)
    if sorted(fields) != sorted(_DATE_FIELDS):
        raise ValueError(
            f"a date layout joins YYYY, MM and DD by '-' or '/', got {date_format!r}"
        )
    pattern = separator.join(_DATE_FIELDS[field] for field in fields)
    date_str = f"cast({value} AS string)"
    field_exprs = (
        f"ltrim(substring_index({date_str}, '{separator}', 1))",
        f"substring_index(substring_index({date_str}, '{separator}', 2), '{separator}', -1)",
        f"rtrim(substring_index({date_str}, '{separator}', -1))",
    )
    return _parse_date_parts(date_str, f" *{pattern} *", dict(zip(fields, field_exprs)))


def parse_swapped_date(value: str) -> str:
    """Parse ``YYYY-DD-MM`` by character position, ignoring the separators and any time component."""
    date_str = f"cast({value} AS string)"
    field_exprs = {
        "YYYY": f"substr({date_str}, 1, 4)",
        "DD": f"substr({date_str}, 6, 2)",
        "MM": f"substr({date_str}, 9, 2)",
    }
    return _parse_date_parts(date_str, _YEAR + r".\d\d.\d\d.*", field_exprs)


def parse_number(value: str) -> str:
    """Parse a finite decimal number, allowing thousands separators, surrounding spaces and an exponent."""
    number_str = f"cast({value} AS string)"
    # Spark's cast alone would also accept 'NaN', '1d', hexadecimal and tab-padded strings.
    return finite_or_null(
        f"if({number_str} RLIKE '[^-+0-9.,eE ]', NULL, try_cast(replace({number_str}, ',', '') AS double))"
    )


def finite_or_null(number: str) -> str:
    """Return the number as a double, or null if it is infinite or NaN. The expression is evaluated only once."""
    # Modulo infinity preserves finite values and turns infinite ones into NaN; adding zero normalizes -0.0 to 0.0.
    return f"(nanvl(({number}) % double('inf'), NULL) + 0D)"


def parse_flag(value: str) -> str:
    """Return true for a true boolean or one of ``TRUE_FLAGS``, and false for anything else, including null."""
    return f"coalesce(cast({value} AS string) IN ({string_literal_list(TRUE_FLAGS)}), false)"


def id_to_string(value: str, data_type: DataType) -> str:
    """Cast an ID to a string, dropping the '.0' from integers that an export widened to floating point."""
    if isinstance(data_type, FractionalType):
        integer_value = f"try_cast({value} AS decimal(38, 0))"
        return f"if({integer_value} = {value}, cast({integer_value} AS string), cast({value} AS string))"
    return f"cast({value} AS string)"
