"""Decode archive text lines into raw events.

Every path into the library goes through :func:`decode_lines`: lines read from gzip archives,
lines stored in a table, and lines arriving in a stream. One ``from_json`` call with the narrow
declared schema parses each line once; Jackson skips undeclared fields without building them.

Semantics, identical for every source:

- a blank line (empty or white space only) is no event;
- a line that is not a JSON object decodes to all-null fields;
- anything after the object, a second object, single quotes and ``NaN`` make a line no JSON object;
- a value of the wrong JSON type (an id quoted as a string, a number as a name) nulls that one
  field, the rest of the line is kept;
- an absent or null object gives a null struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType, VariantType

from starling.functions.schemas import RAW_EVENT

#: Field of the object that the decoder puts behind every line; no event has it.
END = "_end_of_line"


def _loose(kind: DataType) -> DataType:
    """``kind`` with text read as a variant, as the decoder would turn any value into text."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _loose(f.dataType), True) for f in kind.fields])
    return VariantType() if isinstance(kind, StringType) else kind


def _strict(value: Column, kind: DataType) -> Column:
    """A value decoded by :func:`_loose`, with null for text that was another JSON type."""
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_strict(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    return value


def is_blank(line: Column | str = "line") -> Column:
    """True for an empty line or one made only of white space."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def decode_lines(
    lines: DataFrame,
    line_col: str = "line",
    schema: StructType = RAW_EVENT,
    flag_malformed: bool = False,
) -> DataFrame:
    """Add the fields of ``schema`` decoded from the JSON text in ``line_col``.

    The input columns are kept, so a file name or line number travels with its event. A line is
    decoded as the first of two elements of an array; the second marks the end. Text after the
    object, a second object or a bracket that closes the array early then break the array, make it
    longer or hide the mark. With ``flag_malformed`` a boolean ``malformed`` column marks the
    non-blank lines that are not a JSON object.
    """
    text = F.concat(F.lit("["), F.col(line_col), F.lit(f',{{"{END}":1}}]'))
    element = StructType([*_loose(schema).fields, StructField(END, LongType(), True)])
    events = F.from_json(text, ArrayType(element), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The decoded array comes out of a one-element generator. Filters on its fields (a null type,
    # a missing date) then stay above the generator; on a plain projection the optimizer would
    # push them below it and copy the decoder into every predicate, parsing each line many times.
    decoded = lines.select(*lines.columns, F.explode(F.array(events)).alias("_events"))
    event = F.get("_events", F.lit(0))
    whole = (F.size("_events") == 2) & F.get("_events", F.lit(1))[END].isNotNull()
    one = F.coalesce(whole & event.isNotNull(), F.lit(False))
    decoded = decoded.select(*lines.columns, event.alias("_event"), (~one & ~is_blank(line_col)).alias("_malformed"))
    fields = [F.when(~F.col("_malformed"), _strict(F.col(f"_event.{f.name}"), f.dataType)).alias(f.name) for f in schema.fields]
    extra = [F.col("_malformed").alias("malformed")] if flag_malformed else []
    return decoded.select(*lines.columns, *fields, *extra)
