"""Filters and whole-table statistics over the students table.

Gender matches ``'男'`` exactly: other spellings, padding and NULL do not match.
Filters are plain predicates, pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import global_stats
from ledgerline.tables import STUDENTS

MALE = "男"


def adult_males_by_text(students: DataFrame, min_age_exclusive: int = 19) -> DataFrame:
    """Male students older than the bound, filtered by SQL predicate text."""
    return students.where(f"age > {int(min_age_exclusive)}").where(f"gender = '{MALE}'")


def adult_males_by_columns(students: DataFrame, min_age_exclusive: int = 19) -> DataFrame:
    """The same rows as :func:`adult_males_by_text`, from column expressions."""
    return students.where((F.col("age") > min_age_exclusive) & (F.col("gender") == MALE))


ADULT_MALE_STUDENTS_SQL = "SELECT * FROM students WHERE age > 19 AND gender = '男'"


def male_names_and_ages(students: DataFrame) -> DataFrame:
    """Age and name of male students; the filter column is not in the output."""
    return students.where(F.col("gender") == MALE).select("age", "name")


MALE_STUDENT_NAMES_AGES_SQL = "SELECT age, name FROM students WHERE gender = '男'"


def with_declared_schema(students: DataFrame) -> DataFrame:
    """Students under the declared schema: name and gender text, age 32-bit, all nullable."""
    return students.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STUDENTS.fields]
    )


def adult_students(students: DataFrame, min_age: int = 18) -> DataFrame:
    """Students aged ``min_age`` or more (impossible ages kept as they are)."""
    return with_declared_schema(students).where(F.col("age") >= min_age)


ADULT_STUDENTS_SQL = "SELECT name, gender, CAST(age AS INTEGER) AS age FROM students WHERE age >= 18"


def student_age_stats(students: DataFrame) -> DataFrame:
    """Greatest, least and mean age over all non-NULL ages, as one row."""
    return global_stats(
        students, [("age", "max"), ("age", "min"), ("age", "avg")], names=["max_age", "min_age", "avg_age"]
    )


STUDENT_AGE_STATS_SQL = """
SELECT MAX(age) AS max_age, MIN(age) AS min_age, CAST(AVG(age) AS DOUBLE) AS avg_age FROM students
"""


def student_max_age(students: DataFrame) -> DataFrame:
    """Greatest non-NULL age, as one row (NULL when there is none)."""
    return students.groupBy().max("age").withColumnRenamed("max(age)", "max_age")


STUDENT_MAX_AGE_SQL = "SELECT MAX(age) AS max_age FROM students"
