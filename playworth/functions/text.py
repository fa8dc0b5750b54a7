"""Parse numbers, dates and ids from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playworth.functions.numbers import finite_or_null

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Spark's casts also accept "41f", "3d", "inf" and "2026-1", so validate the format first.
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_GROUPED_NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]*)? *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.when(text != "", text)


def strip_id_hyphens(user_id: Column) -> Column:
    """Remove hyphens from a user id to match the mailing system's format."""
    return F.replace(user_id, F.lit("-"), F.lit(""))


def is_missing(cell: Column) -> Column:
    """Check whether a cell is null or, after trimming, one of :data:`NULL_MARKERS`."""
    return cell.isNull() | F.trim(cell).isin(*NULL_MARKERS)


def strip_thousands_separators(cell: Column) -> Column:
    """Remove thousands separators from values like ``1,234.50``. ``1,5`` is left unchanged."""
    return F.when(
        cell.rlike(_GROUPED_NUMBER_PATTERN), F.replace(cell, F.lit(","))
    ).otherwise(cell)


def parse_number(cell: Column) -> Column:
    """Trim a cell and parse it as a finite double; return null if invalid."""
    return _parse_double(F.trim(cell))


def parse_amount(cell: Column) -> Column:
    """Parse a monetary amount with optional thousands separators: 0 if missing, null if invalid."""
    cleaned = F.replace(F.trim(cell), F.lit(","), F.lit(""))
    return F.when(is_missing(cell), 0.0).otherwise(_parse_double(cleaned))


def parse_date(cell: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` date; return null if invalid."""
    return F.when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))


def _parse_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
