"""Join jobs over learners, study programmes and status levels.

``programs`` may list one id twice (two departments), ``learners`` carries
unknown and null programme ids, and ``spark_status`` arrays repeat ids and hold
ids with no status row: each join type shows a different face of that data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import array_membership_join, has_match_flag
from quarry.session import read_table

PAIR_COLUMNS = ["learner_id", "name", "graduate_program", "spark_status", "program_id", "degree", "department", "school"]


def _learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "learners")


def _programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "programs")


def _renamed(learners: DataFrame, programs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give both id columns distinct names so no output column is ambiguous."""
    return learners.withColumnRenamed("id", "learner_id"), programs.withColumnRenamed("id", "program_id")


def program_join(learners: DataFrame, programs: DataFrame, how: str) -> DataFrame:
    """Join on graduate_program = programs.id, keeping both key columns.

    Spark cannot split a popular programme's learners in a right or full join.  These are put
    together from an inner or left join, which it can split, and the programmes without
    learners, found with one row per programme id.
    """
    l, p = _renamed(learners, programs)
    same = l["graduate_program"] == p["program_id"]
    joined = l.join(p, same, {"right": "inner", "full": "left"}.get(how, how)).select(*PAIR_COLUMNS)
    if how not in ("right", "full"):
        return joined
    studied = learners.select(F.col("graduate_program").alias("_studied")).distinct()
    alone = p.join(studied, F.col("program_id") == F.col("_studied"), "left_anti")
    return joined.unionByName(alone, allowMissingColumns=True)


def _joined(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    return program_join(_learners(spark, tables_dir), _programs(spark, tables_dir), how)


def learner_program_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners with their programme rows; unmatched learners drop out."""
    return _joined(spark, tables_dir, "inner")


def learner_program_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every learner, with programme columns null when nothing matches."""
    return _joined(spark, tables_dir, "left")


def learner_program_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every programme row, with learner columns null when nobody studies it."""
    return _joined(spark, tables_dir, "right")


def learner_program_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched rows of both sides kept."""
    return _joined(spark, tables_dir, "full")


def learner_program_cross_conditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A condition handed to the explicit cross-join form applies: equals the inner join."""
    return _joined(spark, tables_dir, "cross")


def learner_program_semi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners whose programme is listed, once each however often the id is listed."""
    l, p = _learners(spark, tables_dir), _programs(spark, tables_dir)
    return l.join(p, l["graduate_program"] == p["id"], "left_semi")


def learner_program_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners with no listed programme, null programme ids included (NOT EXISTS)."""
    l, p = _learners(spark, tables_dir), _programs(spark, tables_dir)
    return l.join(p, l["graduate_program"] == p["id"], "left_anti")


def program_learner_semi_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every programme row with a flag telling whether any learner studies it."""
    return has_match_flag(
        _programs(spark, tables_dir), "id", _learners(spark, tables_dir), "graduate_program", "has_learner"
    )


def learner_program_natural(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural join: the only shared column name is ``id``, so ids are matched."""
    l, p = _learners(spark, tables_dir), _programs(spark, tables_dir)
    joined = l.join(p, on="id", how="inner")
    return joined.select(
        F.col("id").cast("long").alias("id"), "name", "graduate_program", "spark_status", "degree", "department", "school"
    )


def learner_program_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every learner paired with every programme row.

    The output is learners x programmes by definition.  ``programs`` is a fixed lookup of a
    dozen rows, which Spark broadcasts by its size.
    """
    l, p = _renamed(_learners(spark, tables_dir), _programs(spark, tables_dir))
    return l.select("learner_id", "name", "graduate_program").crossJoin(p).select(
        "learner_id", "name", "graduate_program", "program_id", "degree", "department", "school"
    )


def learner_status_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learners matched to each status whose id occurs in their status array."""
    learners = _learners(spark, tables_dir).select("id", "name", "spark_status")
    statuses = read_table(spark, tables_dir, "status_levels")
    joined = array_membership_join(learners, "spark_status", statuses.withColumnRenamed("id", "status_id"), "status_id")
    return joined.select(F.col("id").alias("learner_id"), "name", "status_id", "status", "salary")


def learner_program_using(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join by a shared key name so the result has one graduate_program column."""
    l = _learners(spark, tables_dir)
    p = _programs(spark, tables_dir).withColumnRenamed("id", "graduate_program")
    return l.join(p, on="graduate_program", how="inner").select(
        "graduate_program", "id", "name", "spark_status", "degree", "department", "school"
    )


_PAIR_SQL = """
SELECT l.id AS learner_id, l.name, l.graduate_program, l.spark_status,
       p.id AS program_id, p.degree, p.department, p.school
FROM learners l {join} programs p ON l.graduate_program = p.id
"""

LEARNER_PROGRAM_INNER_SQL = _PAIR_SQL.format(join="JOIN")
LEARNER_PROGRAM_LEFT_SQL = _PAIR_SQL.format(join="LEFT JOIN")
LEARNER_PROGRAM_RIGHT_SQL = _PAIR_SQL.format(join="RIGHT JOIN")
LEARNER_PROGRAM_FULL_SQL = _PAIR_SQL.format(join="FULL JOIN")

LEARNER_PROGRAM_SEMI_SQL = """
SELECT * FROM learners l WHERE EXISTS (SELECT 1 FROM programs p WHERE p.id = l.graduate_program)
"""

LEARNER_PROGRAM_ANTI_SQL = """
SELECT * FROM learners l WHERE NOT EXISTS (SELECT 1 FROM programs p WHERE p.id = l.graduate_program)
"""

PROGRAM_LEARNER_SEMI_ANTI_SQL = """
SELECT p.id, p.degree, p.department, p.school,
       EXISTS (SELECT 1 FROM learners l WHERE l.graduate_program = p.id) AS has_learner
FROM programs p
"""

LEARNER_PROGRAM_NATURAL_SQL = """
SELECT CAST(l.id AS BIGINT) AS id, l.name, l.graduate_program, l.spark_status, p.degree, p.department, p.school
FROM learners l JOIN programs p ON l.id = p.id
"""

LEARNER_PROGRAM_CROSS_SQL = """
SELECT l.id AS learner_id, l.name, l.graduate_program, p.id AS program_id, p.degree, p.department, p.school
FROM learners l CROSS JOIN programs p
"""

LEARNER_STATUS_MEMBERSHIP_SQL = """
SELECT l.id AS learner_id, l.name, s.id AS status_id, s.status, s.salary
FROM learners l JOIN status_levels s ON list_contains(l.spark_status, s.id)
"""

LEARNER_PROGRAM_USING_SQL = """
SELECT p.id AS graduate_program, l.id, l.name, l.spark_status, p.degree, p.department, p.school
FROM learners l JOIN programs p ON l.graduate_program = p.id
"""
