from __future__ import annotations

import pytest

from quarry.features.vectors import scale

SCHEMA = "DEST_COUNTRY_NAME STRING, ORIGIN_COUNTRY_NAME STRING, count BIGINT"


def _write_lines(spark, lines, path):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)


def test_scaling_a_constant_element_gives_zero(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],), ([5.0, 5.0],)], "features array<double>")
    unit = scale(df, "features", "u", with_mean=False).collect()
    z = scale(df, "features", "z", with_mean=True).collect()
    assert [r.u[1] for r in unit] == [0.0, 0.0, 0.0]
    assert [r.z[1] for r in z] == [0.0, 0.0, 0.0]
    assert [round(r.z[0], 9) for r in z] == [-1.0, 0.0, 1.0]
