"""Compare values in their native types and format them as strings."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    concat,
    format_string,
    from_json,
    isnan,
    lit,
    octet_length,
    sha2,
    substring_index,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

Renderer = Callable[[Column, DataType], Column]

_FLOAT_TYPES = (FloatType, DoubleType)
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_NESTED_TYPES = (ArrayType, MapType, StructType)
_DIGEST_LENGTH = 44


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate first and last name with a space, without trimming. Return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def missing_as_null(value: Column, data_type: DataType) -> Column:
    """Normalize missing values (null, NaN and empty strings) to null."""
    if isinstance(data_type, StringType):
        return empty_as_null(value)
    if isinstance(data_type, _FLOAT_TYPES):
        return when(~isnan(value), value)
    return value


def is_distinct_from(old: Column, new: Column) -> Column:
    """Test for null-safe inequality: two nulls are equal, and the result is never null."""
    return ~new.eqNullSafe(old)


def digest_if_long(text: Column) -> Column:
    """Replace long strings with their SHA-256 digest. Unhashed strings are always shorter than a digest."""
    is_long = octet_length(text) >= _DIGEST_LENGTH
    return when(is_long, base64(unhex(sha2(text, 256)))).otherwise(text)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must be non-null."""
    terms = [condition.cast("int") for condition in conditions] or [lit(0)]
    # Pairwise addition keeps the expression tree shallow for tables with hundreds of columns.
    while len(terms) > 1:
        terms = [*terms[2:], terms[0] + terms[1]]
    return terms[0]


def text_at_index(index_col: Column, text_cols: Sequence[Column]) -> Column:
    """Select the string at a zero-based index. Only the selected expression is evaluated."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for index, text in enumerate(text_cols):
        case_expr = case_expr.when(index_col == index, text)
    return case_expr


def as_text(value: Column, data_type: DataType) -> Column:
    """Format any value as a string: ISO dates, decimals at their scale, hex for binary, JSON for nested types."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, _NESTED_TYPES):
        return to_json(value)
    return value.cast("string")


def as_flag_text(value: Column, data_type: DataType) -> Column:
    """Like ``as_text``, but format numeric 0 and 1 as ``False`` and ``True``."""
    text = as_text(value, data_type)
    if isinstance(data_type, NumericType):
        return when(value == 0, "False").when(value == 1, "True").otherwise(text)
    return text


def as_short_text(value: Column, data_type: DataType) -> Column:
    """Like ``as_text``, but round floats to two decimal places and truncate timestamps to the second."""
    if isinstance(data_type, _FLOAT_TYPES):
        return when(value.isNotNull(), format_string("%.2f", F.round(value, 2)))
    if isinstance(data_type, _TIMESTAMP_TYPES):
        return substring_index(value.cast("string"), ".", 1)
    return as_text(value, data_type)


def from_text(text: Column, data_type: DataType, or_null: bool = False) -> Column:
    """Parse ``as_text`` output back to ``data_type``. With ``or_null``, invalid input yields null instead of failing."""
    if isinstance(data_type, BinaryType):
        return unhex(text)
    if isinstance(data_type, _NESTED_TYPES):
        return from_json(text, data_type)
    return text.try_cast(data_type) if or_null else text.cast(data_type)
