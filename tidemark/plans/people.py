"""Jobs over the grade and salary streams and the student dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import joins, routing
from tidemark.sources.tables import scan_table

GRADE_SALARY_WINDOW_JOIN_SQL = """
WITH g AS (SELECT *, epoch_us(ts) - epoch_us(ts) % 2000000 AS w FROM grades),
     s AS (SELECT *, epoch_us(ts) - epoch_us(ts) % 2000000 AS w FROM salaries)
SELECT grade_id, salary_id, g.name, make_timestamp(g.w) AS window_start,
       make_timestamp(g.w + 2000000) AS window_end, grade, salary
FROM g JOIN s ON g.name = s.name AND g.w = s.w
"""

STUDENT_TABLE_SCAN_SQL = """
SELECT id, regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name,
       regexp_replace(password, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS password, age
FROM students
"""

CONTROL_AND_BLANK_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def grade_salary_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grade-salary pair of one person name inside the same 2-second window."""
    grades = scan_table(spark, data_dir, "grades")
    salaries = scan_table(spark, data_dir, "salaries")
    return joins.window_join(grades, salaries, "name", "ts", 2_000_000,
                             left_cols=["grade_id", "grade"], right_cols=["salary_id", "salary"]) \
        .select("grade_id", "salary_id", "name", "window_start", "window_end", "grade", "salary")


def trim_control(col: str):
    """Remove leading and trailing characters at or below U+0020, keeping null."""
    return F.regexp_replace(F.col(col), CONTROL_AND_BLANK_EDGES, "")


def scan_students(students: DataFrame) -> DataFrame:
    return students.select("id", trim_control("name").alias("name"),
                           trim_control("password").alias("password"), "age")


def student_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table as typed rows with both string columns trimmed."""
    return scan_students(scan_table(spark, data_dir, "students"))


def publish_rows_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student row as a JSON message with a null key for topic 'student'."""
    students = scan_table(spark, data_dir, "students")
    return routing.topic_messages(students, F.lit("student"),
                                  [F.col("id"), F.col("name"), F.col("password"), F.col("age")])
