"""Queries over JSON person profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.jobs.files import describe_json_columns
from flowtable.jobs.profiles import (
    count_hobbies,
    export_names_and_ages,
    parse_profiles,
    sort_by_age,
)
from flowtable.operators.grouping import count_by
from flowtable.plans.workspace import new_scratch_path
from flowtable.queries.tables import export_text_files, delivery_bytes, person_lines
from flowtable.sources.json_lines import classify_lines, infer_member_types
from flowtable.sources.text import read_lines
from flowtable.streaming.control import Run

# DuckDB accepts trailing commas, NaN and Infinity, so explicitly reject them outside string literals.
_DOCUMENTS = r"""(
    SELECT line, regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
           CASE WHEN json_valid(line) AND NOT regexp_matches(skeleton, '(?i),\s*[]}]|nan|inf')
                THEN line::JSON END AS doc
    FROM person_lines WHERE folder = 'profiles'
)"""

_PROFILES = f"""(
    SELECT CASE WHEN json_type(doc, 'name') = 'VARCHAR' THEN doc ->> 'name' END AS name,
           CASE WHEN json_type(doc, 'age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> 'age' AS INT) END AS age,
           CASE WHEN json_type(doc, 'hobby') = 'VARCHAR' THEN doc ->> 'hobby' END AS hobby
    FROM {_DOCUMENTS} WHERE json_type(doc) = 'OBJECT'
)"""


def json_line_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each line of the profile files as a JSON object, an array or a parse error."""
    return classify_lines(read_lines(spark, _export_profile_files(spark, sf_dir)))


JSON_LINE_CLASSIFY_SQL = f"""
    SELECT line, CASE json_type(doc) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'other' ELSE 'error' END AS outcome,
           CASE WHEN outcome = 'object' THEN list_sort(list_distinct(json_keys(doc))) END AS members
    FROM {_DOCUMENTS}
"""


def profiles_infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the JSON field names and types of the profile files."""
    return infer_member_types(read_lines(spark, _export_profile_files(spark, sf_dir)))


PROFILES_INFER_SCHEMA_SQL = f"""
    WITH seen AS (
        SELECT DISTINCT entry.key AS member,
               CASE WHEN entry.type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
                    WHEN entry.type = 'VARCHAR' THEN 'string'
                    WHEN regexp_full_match(entry.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                    WHEN entry.type <> 'NULL' THEN 'number' END AS seen_kind
        FROM (SELECT doc FROM {_DOCUMENTS} WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS entry
    )
    SELECT member, CASE WHEN count(seen_kind) = 1 THEN min(seen_kind)
                        WHEN bool_and(seen_kind IN ('integer', 'number')) THEN 'number' ELSE 'string' END AS kind
    FROM seen GROUP BY member
"""


def profiles_inferred_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the profile files with schema inference and report each column's type and non-null count."""
    return describe_json_columns(spark, _export_profile_files(spark, sf_dir))


def profiles_json_to_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the name and age of every profile as CSV and read the export back."""
    return export_names_and_ages(
        spark, _export_profile_files(spark, sf_dir), new_scratch_path(spark, "export")
    )


PROFILES_JSON_TO_CSV_SQL = f"SELECT name, age FROM {_PROFILES}"


def profiles_next_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each profile's name as ``username``, along with its current age and its age next year."""
    next_age = (F.col("age").cast("long") + 1).alias("next_age")
    return _load_profiles(spark, sf_dir).select(
        F.col("name").alias("username"), "age", next_age
    )


PROFILES_NEXT_AGE_SQL = (
    f"SELECT name AS username, age, age::BIGINT + 1 AS next_age FROM {_PROFILES}"
)


def profiles_count_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count profiles by age."""
    return count_by(_load_profiles(spark, sf_dir), "age")


PROFILES_COUNT_BY_AGE_SQL = f"SELECT age, count(*) AS n FROM {_PROFILES} GROUP BY age"


def profiles_sort_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers to profiles by descending age, then by name, with nulls last."""
    return sort_by_age(person_lines(spark, sf_dir, "profiles"))


PROFILES_SORT_BY_AGE_SQL = f"""
    SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, name NULLS LAST) AS row_no, name, age FROM {_PROFILES}
"""


def stream_young_hobby_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the profile files and count people under 25 by hobby."""
    input_dir = _export_profile_files(spark, sf_dir)
    run = Run.over(read_lines(spark, input_dir))
    return count_hobbies(
        spark, input_dir, run, younger_than=25, delivery_bytes=delivery_bytes(spark)
    ).finish()


STREAM_YOUNG_HOBBY_COUNTS_SQL = (
    f"SELECT hobby, count(*) AS n FROM {_PROFILES} WHERE age < 25 GROUP BY hobby"
)


def _load_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_profiles(person_lines(spark, sf_dir, "profiles"))


def _export_profile_files(spark: SparkSession, sf_dir: str) -> str:
    return export_text_files(person_lines(spark, sf_dir, "profiles"))
