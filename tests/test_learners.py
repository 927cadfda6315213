from __future__ import annotations

import os

import pytest

from oracle import assert_matches
from quarry.plans import learners as L

ORACLES = [
    (L.learner_program_inner, L.LEARNER_PROGRAM_INNER_SQL),
    (L.learner_program_left, L.LEARNER_PROGRAM_LEFT_SQL),
    (L.learner_program_right, L.LEARNER_PROGRAM_RIGHT_SQL),
    (L.learner_program_full, L.LEARNER_PROGRAM_FULL_SQL),
    (L.learner_program_cross_conditional, L.LEARNER_PROGRAM_INNER_SQL),
    (L.learner_program_semi, L.LEARNER_PROGRAM_SEMI_SQL),
    (L.learner_program_anti, L.LEARNER_PROGRAM_ANTI_SQL),
    (L.program_learner_semi_anti, L.PROGRAM_LEARNER_SEMI_ANTI_SQL),
    (L.learner_program_natural, L.LEARNER_PROGRAM_NATURAL_SQL),
    (L.learner_program_cross, L.LEARNER_PROGRAM_CROSS_SQL),
    (L.learner_status_membership, L.LEARNER_STATUS_MEMBERSHIP_SQL),
    (L.learner_program_using, L.LEARNER_PROGRAM_USING_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), tables, sql)


def test_semi_and_anti_partition_learners(spark, tables):
    semi = L.learner_program_semi(spark, tables).count()
    anti = L.learner_program_anti(spark, tables).count()
    assert semi + anti == L._learners(spark, tables).count()


def test_array_membership_plan_has_no_nested_loop(spark, tables):
    plan = L.learner_status_membership(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_made_up_membership_counts_repeats_once(spark):
    # Made-up learners: a repeated status, an unknown status, empty and null arrays.
    learners = spark.createDataFrame(
        [(1, "a", 0, [100, 100, 1000]), (2, "b", 0, []), (3, "c", 0, None), (4, "d", 0, [250, 100])],
        "id long, name string, graduate_program int, spark_status array<int>",
    )
    statuses = spark.createDataFrame([(100, "x", 1), (250, "y", 2)], "id int, status string, salary int")
    from quarry.operators.joins import array_membership_join

    out = array_membership_join(learners, "spark_status", statuses.withColumnRenamed("id", "sid"), "sid")
    assert sorted((r.id, r.sid) for r in out.collect()) == [(1, 100), (4, 100), (4, 250)]
