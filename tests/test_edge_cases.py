"""Edge cases of keys, headers and the workspace folder, on rows made up for the tests."""

from __future__ import annotations

import os
import tempfile

from casegrid.operators import align, quality
from casegrid.sources.tables import read_wide_csv
from casegrid.sources.workspace import new_run_dir, workspace_root

WIDE = "province_state string, country_region string, lat double, lon double, d_2021_01_01 bigint, d_2021_01_02 bigint"


def test_keys_that_join_to_the_same_text_stay_apart(spark):
    # Made-up locations whose underscore-joined keys collide: ('A_B', 'C') and ('A', 'B_C').
    confirmed = spark.createDataFrame([("C", "A_B", 1.0, 1.0, 1, 2), ("B_C", "A", 2.0, 2.0, 10, 20)], WIDE)
    deaths = spark.createDataFrame([("C", "A_B", 1.0, 1.0, 0, 1)], WIDE)
    recovered = spark.createDataFrame([], WIDE)
    rows = {(r["pais"], r["estado"], r["data"].day): r["quantidade_mortes"] for r in align.align_anchored(confirmed, deaths, recovered).collect()}
    assert rows == {("A_B", "C", 1): 0, ("A_B", "C", 2): 1, ("A", "B_C", 1): None, ("A", "B_C", 2): None}
    found = quality.composite_key_collisions({"confirmed": confirmed, "deaths": deaths, "recovered": recovered})
    assert sorted((r["pais"], r["estado"]) for r in found.collect()) == [("A", "B_C"), ("A_B", "C")]


def test_conflicting_copies_resolve_to_the_largest_value_in_any_order(spark):
    # Made-up copies of one location with different counts, one of them NULL.
    rows = [("P", "C", 1.0, 1.0, 5, None), ("P", "C", 1.0, 1.0, 7, 3), ("P", "C", 1.0, 1.0, None, 9)]
    outs = []
    for ordering in (rows, rows[::-1]):
        df = spark.createDataFrame(ordering, WIDE).repartition(3)
        empty = spark.createDataFrame([], WIDE)
        outs.append(sorted((r["data"].day, r["quantidade_confirmados"]) for r in align.align_anchored(df, empty, empty).collect()))
    assert outs[0] == outs[1] == [(1, 7), (2, 9)]


def test_two_digit_years_read_as_2000s(spark):
    path = os.path.join(tempfile.mkdtemp(), "wide.csv")
    # A made-up row with a 1995-looking header, which reads as 2095 as Spark's yy pattern does.
    with open(path, "w") as f:
        f.write("Province/State,Country/Region,Lat,Long,1/2/95\nP,C,1,2,4\n")
    assert read_wide_csv(spark, path).columns[-1] == "d_2095_01_02"


def test_workspace_uses_the_session_checkpoint_folder(spark):
    root = workspace_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root)
