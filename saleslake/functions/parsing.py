"""Parse strings into typed values. Invalid input becomes null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

_NUMBER_PATTERN = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, rejecting forms Spark would accept, like ``NaN`` or ``7d``."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column) -> Column:
    """Parse an integer, also accepting forms like ``1.0``."""
    number = parse_number(text)
    return when(number % 1 == 0, number.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd date with an optional time as a timestamp without time zone."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))


_PARSERS = {
    DoubleType: parse_number,
    IntegerType: parse_integer,
    DateType: parse_date,
    TimestampNTZType: parse_timestamp,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse strings as ``data_type``, recursing into arrays and structs to parse each leaf."""
    if isinstance(data_type, ArrayType):
        return transform(text, lambda element: parse_as(element, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [parse_as(text[f.name], f.dataType).alias(f.name) for f in data_type]
        return when(text.isNotNull(), struct(*fields))
    if isinstance(data_type, StringType):
        return text
    return _PARSERS[type(data_type)](text)
