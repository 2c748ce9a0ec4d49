"""Readers on small files written by the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from incident_lake.schemas import HOLIDAY_RECORD
from incident_lake.sources.json import parse_json_array, read_json_array_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_one_array_per_file(spark, tmp):
    root = os.path.join(tmp, "replies")
    # Made-up holiday replies: a pretty-printed array, a cut-off array, an object and an error page.
    _write(os.path.join(root, "request_id=1", "a.json"), '[\n  {"date": "2024-01-01",\n   "name": "F\\u00eate", "types": ["Public"]},\n  {"name": "No Date"}\n]\n')
    _write(os.path.join(root, "request_id=2", "a.json"), '[{"date": "2024-02-01", "name": "Cut"}, {"date": ')
    _write(os.path.join(root, "request_id=3", "a.json"), '{"date": "2024-03-01", "name": "Object"}')
    _write(os.path.join(root, "request_id=4", "a.json"), "<html><body>Service Unavailable</body></html>")
    rows = read_json_array_files(spark, root, HOLIDAY_RECORD).select("request_id", "date", "name", "types").collect()
    got = sorted(((r["request_id"], r["date"], r["name"], r["types"]) for r in rows), key=lambda t: t[2])
    assert got == [(1, "2024-01-01", "Fête", ["Public"]), (1, None, "No Date", None)]


# Made-up replies that hold something else than one complete array.
NOT_ONE_ARRAY = [
    '[{"name":"a"}][{"name":"b"}]',
    '[{"name":"a"}],[{"name":"b"}]',
    '[{"name":"a"}] oops []',
    "[{'name':'a'}]",
    '[{"name":NaN}]',
    '[{"name":"a"}]] oops',
    '[{"name":"a"}]],[[{"name":"b"}]',
    '[{"name":"a"}]} oops',
    '[{"name":"a"}],"a":[{"name":"b"}]',
    '[{"name":"a"}',
    '{"name":"a"}',
    '[[{"name":"a"}]]',
    "",
    None,
]


def test_only_one_complete_array_counts(spark, tmp):
    bodies = [*NOT_ONE_ARRAY, '[{"name":"a"},{"name":null}]', " [ ] "]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    parsed = dict(df.select("i", F.size(parse_json_array(F.col("body"), HOLIDAY_RECORD))).collect())
    assert [parsed[i] for i in range(len(NOT_ONE_ARRAY), len(bodies))] == [2, 0]
    assert all(parsed[i] is None for i in range(len(NOT_ONE_ARRAY))), parsed
    for i, body in enumerate(bodies):
        _write(os.path.join(tmp, f"i={i}", "a.json"), body or "")
    assert {r.i for r in read_json_array_files(spark, tmp, HOLIDAY_RECORD).collect()} == {len(NOT_ONE_ARRAY)}
