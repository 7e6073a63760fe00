"""Plain file sources and sinks on invented files: BOM, quoted fields, separators, line round trips."""

import os

from presslab.plans.profile import profile_tables


def test_profile_of_columns(spark):
    df = spark.createDataFrame([(1, "ab", -0.0), (1, None, 0.0), (2**60, "", None), (2**60 + 1, "ab", 2.5)],
                               "id bigint, text string, size double")
    got = {r["column_name"]: tuple(r)[2:] for r in profile_tables(spark, {"t": df}).collect()}
    assert got == {"id": (4, 0, 3, 1.0, float(2**60), None), "text": (4, 1, 2, None, None, 4),
                   "size": (4, 1, 2, 0.0, 2.5, None)}
    empty = {r["column_name"]: tuple(r)[2:] for r in profile_tables(spark, {"t": df.limit(0)}).collect()}
    assert empty == {"id": (0, 0, 0, None, None, None), "text": (0, 0, 0, None, None, 0), "size": (0, 0, 0, None, None, None)}
