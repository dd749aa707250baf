"""Type inference for delivered CSV files, and restarts of the ingest. All files are made up for the tests."""

import datetime as dt
import gzip
import os

import pytest

from lojastar.sources.lake import Lakehouse
from lojastar.streaming.typed import TYPES, column_types, fitting_types, ingest_typed, narrowest, typed_stream


def deliver(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        (["1", "-20", "+3", "", None], "bigint"), (["", None], "bigint"), (["1", "2.5"], "double"), (["99999999999999999999"], "double"),
        (["NaN", "-Infinity", "1.0E7"], "double"), (["2025-02-28"], "date"), (["2025-02-30"], "string"), (["1", "2025-02-28"], "string"),
        (["2025-02-28", "2025-02-28T10:00:00"], "timestamp_ntz"), (["2025-02-28 10:00:00.123456"], "timestamp_ntz"), (["10:00"], "string"),
        ([" 1"], "string"), (["1\n"], "string"), (["1d"], "string"), (["true"], "string"),
    ],
)
def test_a_column_has_the_first_type_that_all_values_fit(spark, values, kind):
    rows = spark.createDataFrame([(v,) for v in values], "`a.b` string").repartition(3)
    assert narrowest(fitting_types(rows, ["a.b"])["a.b"]) == kind
    assert kind in TYPES


def test_later_files_widen_types_without_losing_text(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    folder = str(tmp_path / "landing")
    stream = typed_stream("visits", folder, lake, str(tmp_path / "state"))
    assert ingest_typed(spark, [stream], lake) == {}
    deliver(folder, "a.csv", "code,n,day", "007,1,2025-01-01", "008,,2025-01-02")
    first = ingest_typed(spark, [stream], lake)["visits"]
    assert [first.schema[c].dataType.simpleString() for c in ("code", "n", "day")] == ["bigint", "bigint", "date"]
    deliver(folder, "b.csv", "day,note,n", "2025-01-03,new,3")  # other order, a new column, none missing a type
    second = ingest_typed(spark, [stream], lake)["visits"]
    assert {(r.code, r.n, r.day, r.note) for r in second.collect()} == {
        (7, 1, dt.date(2025, 1, 1), None), (8, None, dt.date(2025, 1, 2), None), (None, 3, dt.date(2025, 1, 3), "new"),
    }
    deliver(folder, "c.csv", "code,n", "x9,2.5")
    third = ingest_typed(spark, [stream], lake)["visits"]
    assert {(r.code, r.n) for r in third.collect()} == {("007", 1.0), ("008", None), (None, 3.0), ("x9", 2.5)}
    assert {r.column_name: r.data_type for r in column_types(lake, "visits").collect()} == {"code": "string", "n": "double", "day": "date", "note": "string"}
    # another session finds the table by its name; a run without new files changes nothing
    assert spark.newSession().table("bronze_visits").count() == 4
    assert ingest_typed(spark, [stream], lake)["visits"].count() == 4
