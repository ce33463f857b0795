"""Which fields, of which JSON types, archived events really hold."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for any number written without, and with, a fraction or exponent.
INTEGER, DECIMAL = 0, 0.5
NAMES = {dict: "object", list: "array", str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


DECODER = json.JSONDecoder(parse_int=lambda _: INTEGER, parse_float=lambda _: DECIMAL, parse_constant=_refuse)


def line_fields(line: str) -> tuple[str | None, set[tuple[str, str]]] | None:
    """The event type of a line and its distinct ``(path, value type)`` pairs; None if it is no JSON object."""
    try:
        event = DECODER.decode(line)
    except (ValueError, RecursionError):
        return None
    if not isinstance(event, dict):
        return None
    found: set[tuple[str, str]] = set()
    waiting: list[tuple[str, dict | list]] = [("", event)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            start = f"{path}." if value is not event else ""
            inside = [(start + name, member) for name, member in value.items()]
        else:
            inside = [(f"{path}[]", element) for element in value]
        for place, member in inside:
            found.add((place, NAMES[type(member)]))
            if isinstance(member, dict | list):
                waiting.append((place, member))
    kind = event.get("type")
    return kind if isinstance(kind, str) else None, found


def _text(value: str | None) -> str | None:
    """``value`` with half surrogate pairs, which UTF-8 can't hold, as question marks."""
    return value if value is None else value.encode("utf-8", "replace").decode()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for line in batch.column(0).to_pylist():
            fields = line_fields(line) if line else None
            if fields:
                counts.update((fields[0], *field) for field in fields[1])
        rows = [(_text(kind), _text(path), value_type, lines) for (kind, path, value_type), lines in counts.items()]
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.string(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["event_type", "path", "value_type", "lines"])


def field_inventory(lines: DataFrame) -> DataFrame:
    """Per event type, path and JSON type of a value: how many of the texts in ``line`` hold such a value.

    A path names the members that lead to a value, joined by dots, with ``[]`` for each array entered. A line counts
    once for each path, however many elements an array has. Of a name repeated in one object the last value counts.
    Texts that are no JSON object are left out. Paths aren't known beforehand, so lines are read in Python; each batch
    is counted before anything is shuffled, which leaves a few rows per task.
    """
    counted = lines.select("line").mapInArrow(_count, "event_type string, path string, value_type string, lines long")
    return counted.groupBy("event_type", "path", "value_type").agg(F.sum("lines").alias("lines"))
