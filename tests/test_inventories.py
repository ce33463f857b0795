"""Audit of Delta copies and inventory of event fields, on rows made up for the test."""

from __future__ import annotations

import json

from starling.operators.delta_files import audit_delta_files
from starling.operators.inventory import field_inventory


def _commit(version, *actions, name="{:020d}.json"):
    """Log lines of one version of table ``out/t``."""
    return [("out/t/_delta_log/" + name.format(version), n, a if isinstance(a, str) else json.dumps(a)) for n, a in enumerate(actions)]


def _add(path, size):
    return {"add": {"path": path, "size": size}}


def _remove(path):
    return {"remove": {"path": path}}


def test_delta_files_by_last_action(spark):
    log = [
        *_commit(9, _add("a.parquet", 10), _add("b.parquet", 10), _add("c.parquet", 10), _add("d=1/e.parquet", 5), _add("gone.parquet", 1)),
        *_commit(10, _remove("a.parquet"), _remove("b.parquet"), _remove("gone.parquet"), "", "no json", {"add": "text"}, {"commitInfo": {}}),
        *_commit(11, _add("a.parquet", 12)),
        *_commit(12, _remove("c.parquet"), name=".{:020d}.json.tmp"),  # never committed
        *_commit(12, _remove("c.parquet"), name="{:019d}.json"),
        (f"out/t/_delta_log/{'9' * 20}.json", 1, json.dumps(_add("late.parquet", 3))),  # a version beyond a long
    ]
    listed = [("a.parquet", 12), ("b.parquet", 10), ("c.parquet", 9), ("d=1/e.parquet", 5), ("stray.parquet", 4), ("d=1/deep.parquet", 4),
              ("x.crc", 1), (f"_delta_log/{9:020d}.json", 1), ("_delta_log/1.checkpoint.parquet", 1)]
    listing = spark.createDataFrame([(f"out/t/{p}", n) for p, n in listed] + [("out/other/s.parquet", 1)], "path string, length long")
    log = spark.createDataFrame(log, "log_path string, line_no long, line string")
    found = audit_delta_files(listing, log).collect()
    assert {(r.file_path, r.length, r.status) for r in found} == {
        ("a.parquet", 12, "live"), ("b.parquet", 10, "removed"), ("c.parquet", 9, "damaged"), ("d=1/e.parquet", 5, "live"),
        ("late.parquet", None, "missing"), ("stray.parquet", 4, "stray"),
    }
    assert len(found) == 6 and {r.table_path for r in found} == {"out/t"}
    assert audit_delta_files(listing, log.limit(0)).count() == 0


def test_fields_of_events(spark):
    lines = [
        '{"type":"A","n":1,"x":{"y":[{"z":1.0},{"z":2e3},{"z":null}],"e":{}}}',
        '{"type":"A","n":1,"n":"last","x":[[true]]}',
        '{"type":"A","n":1,"n":"last","x":[[true]]}',  # a repeated line counts again
        '{"type":5,"\\u006e":-7}', ' {"n":12345678901234567890123} ',
        '{"n":NaN}', '{"n":1} {"n":1}', '[{"n":1}]', "", None, "{",
    ]
    found = field_inventory(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert {tuple(r) for r in found.collect()} == {
        ("A", "type", "string", 3), ("A", "n", "integer", 1), ("A", "n", "string", 2), ("A", "x", "object", 1), ("A", "x", "array", 2),
        ("A", "x.y", "array", 1), ("A", "x.y[]", "object", 1), ("A", "x.y[].z", "decimal", 1), ("A", "x.y[].z", "null", 1),
        ("A", "x.e", "object", 1), ("A", "x[]", "array", 2), ("A", "x[][]", "boolean", 2),
        (None, "type", "integer", 1), (None, "n", "integer", 2),
    }
