"""Student filter and statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import students as plans
from ledgerline.tables import read_table


def adult_male_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male students older than nineteen (the column-expression form)."""
    return plans.adult_males_by_columns(read_table(spark, data_dir, "students"))


def male_student_names_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and name of male students."""
    return plans.male_names_and_ages(read_table(spark, data_dir, "students"))


def adult_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students aged eighteen or more under the declared schema."""
    return plans.adult_students(read_table(spark, data_dir, "students"))


def student_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest, least and mean age."""
    return plans.student_age_stats(read_table(spark, data_dir, "students"))


def student_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest age."""
    return plans.student_max_age(read_table(spark, data_dir, "students"))
