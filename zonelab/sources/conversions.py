"""Safe casts from source types to declared types that never silently alter a value."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from zonelab.functions.labels import parse_zone_id

# Possible outcomes of casting a value.
NULL, EXACT, LOSSY, UNREADABLE = OUTCOMES = ("null", "exact", "lossy", "unreadable")

_CAST_ERROR_TYPE = "struct<column_name: string, value: string, outcome: string>"


class Conversion(NamedTuple):
    """A source value, its cast result, and whether the cast is lossless."""

    given: Column
    cast: Column
    is_faithful: Column

    @property
    def value(self) -> Column:
        """The value in the target type, or null if the cast fails or is lossy."""
        return F.when(self.is_faithful, self.cast)

    @property
    def fails(self) -> Column:
        """Whether the source value is non-null and cannot be represented in the target type."""
        return self.given.isNotNull() & self.value.isNull()

    @property
    def outcome(self) -> Column:
        """One of ``OUTCOMES``. Lossy means that the cast succeeds but changes the value."""
        return (
            F.when(self.given.isNull(), NULL)
            .when(self.cast.isNull(), UNREADABLE)
            .when(self.is_faithful, EXACT)
            .otherwise(LOSSY)
        )


def build_conversion(
    name: str, source_type: DataType, target_type: DataType
) -> Conversion:
    """Build the conversion of a column from its source type to the target type.

    A value is exact if it survives a round-trip cast, so 41.0 is a valid integer and 41.7 is not.
    Strings only need to parse; for integer targets they must be ASCII digits, with an optional sign
    and surrounding spaces. A timestamp cast to TIMESTAMP_NTZ becomes its UTC wall-clock time,
    regardless of the session time zone.
    """
    source = F.col(f"`{name}`")
    always_true = F.lit(True)
    cast = source.try_cast(target_type.simpleString())
    match source_type, target_type:
        case TimestampType(), TimestampNTZType():
            return Conversion(
                source, micros_to_timestamp_ntz(F.unix_micros(source)), always_true
            )
        case StringType(), IntegralType():
            parsed = F.expr(parse_zone_id(f"`{name}`"))
            return Conversion(
                source, parsed.try_cast(target_type.simpleString()), always_true
            )
        case (StringType(), _) | (_, StringType()):
            return Conversion(source, cast, always_true)
        case FloatType() | DoubleType(), IntegralType():
            # Spark casts 2**63 to 2**63 - 1, which rounds back and would pass the round-trip check.
            cast = F.when(source < 2.0**63, cast)
        case IntegralType(), FloatType() | DoubleType():
            return Conversion(
                source, cast, (cast < 2.0**63) & (cast.try_cast("long") == source)
            )
    round_trip = cast.try_cast(source_type.simpleString())
    return Conversion(
        source,
        cast,
        always_true if source_type == target_type else round_trip == source,
    )


def build_conversions(frame: DataFrame, schema: str) -> dict[str, Conversion]:
    """Build a conversion from the DataFrame's columns for each field of the target schema.

    Column names are matched case-insensitively, and missing columns become null.
    """
    source_fields = {field.name.lower(): field for field in frame.schema}

    def convert_field(name: str, target_type: DataType) -> Conversion:
        if (field := source_fields.get(name.lower())) is not None:
            return build_conversion(field.name, field.dataType, target_type)
        typed_null = F.lit(None).cast(target_type.simpleString())
        return Conversion(typed_null, typed_null, F.lit(True))

    return {
        f.name: convert_field(f.name, f.dataType) for f in StructType.fromDDL(schema)
    }


def conform_to_schema(frame: DataFrame, schema: str) -> DataFrame:
    """Cast a DataFrame to the target schema. Failed or lossy casts produce null."""
    return frame.select(
        *(c.value.alias(name) for name, c in build_conversions(frame, schema).items())
    )


def find_rejected_values(
    frame: DataFrame, schema: str, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per value that cannot be cast losslessly to the target schema.

    Columns are ``passthrough_cols``, ``column_name``, the source ``value`` as a string, and
    ``outcome``.
    """
    cast_errors = [
        F.when(c.fails, F.struct(F.lit(name), c.given.cast("string"), c.outcome)).cast(
            _CAST_ERROR_TYPE
        )
        for name, c in build_conversions(frame, schema).items()
    ]
    invalid_rows = frame.where(F.coalesce(*cast_errors).isNotNull())
    return invalid_rows.select(
        *passthrough_cols, F.inline(F.array_compact(F.array(*cast_errors)))
    )


def micros_to_timestamp_ntz(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to TIMESTAMP_NTZ."""
    return F.timestamp_add(
        "MICROSECOND", microseconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
