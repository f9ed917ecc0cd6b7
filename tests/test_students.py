from ledgerline.jobs import students as jobs
from ledgerline.plans import students as plans
from ledgerline.tables import STUDENTS
from tests.conftest import assert_matches_sql, rows_of


def test_adult_male_students(spark, data_dir):
    df = jobs.adult_male_students(spark, data_dir)
    assert_matches_sql(df, data_dir, plans.ADULT_MALE_STUDENTS_SQL)
    from ledgerline.tables import read_table

    students = read_table(spark, data_dir, "students")
    assert sorted(rows_of(plans.adult_males_by_text(students)), key=str) == sorted(rows_of(df), key=str)


def test_filter_examples(spark):
    # made-up students
    rows = [("张三", "男", 32), ("李四", "男", 42), ("王五", "女", 34), ("赵六", " 男", 50), ("钱七", "男", None)]
    df = spark.createDataFrame(rows, STUDENTS)
    assert [r.name for r in plans.adult_males_by_text(df).collect()] == ["张三", "李四"]
    assert [r.name for r in plans.adult_males_by_columns(df).collect()] == ["张三", "李四"]
    stats = plans.student_age_stats(df.where("gender = '男' or gender = '女'").where("age is not null")).collect()[0]
    assert (stats.max_age, stats.min_age, stats.avg_age) == (42, 32, 36.0)


def test_male_student_names_ages(spark, data_dir):
    assert_matches_sql(jobs.male_student_names_ages(spark, data_dir), data_dir, plans.MALE_STUDENT_NAMES_AGES_SQL)


def test_adult_students(spark, data_dir):
    df = jobs.adult_students(spark, data_dir)
    assert df.schema == STUDENTS
    assert_matches_sql(df, data_dir, plans.ADULT_STUDENTS_SQL)


def test_student_age_stats(spark, data_dir):
    assert_matches_sql(jobs.student_age_stats(spark, data_dir), data_dir, plans.STUDENT_AGE_STATS_SQL)


def test_student_stats_on_empty(spark):
    empty = spark.createDataFrame([], STUDENTS)
    assert plans.student_age_stats(empty).collect()[0].asDict() == {"max_age": None, "min_age": None, "avg_age": None}
    assert plans.student_max_age(empty).collect()[0].max_age is None


def test_student_max_age(spark, data_dir):
    assert_matches_sql(jobs.student_max_age(spark, data_dir), data_dir, plans.STUDENT_MAX_AGE_SQL)
