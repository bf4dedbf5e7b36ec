"""Jobs on a wide-column table of students, with name, gender and age in the column family ``info``."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowtable.sources.cells import CellTable
from flowtable.sources.records import LineCounts, RecordLayout

logger = logging.getLogger(__name__)

COLUMN_FAMILY = "info"
STUDENT_SCHEMA = "name string, gender string, age int"
STUDENT_LAYOUT = RecordLayout(
    f"row_key string, {STUDENT_SCHEMA}", non_empty=("row_key",)
)


class StudentScanResult(NamedTuple):
    """The latest record for each student, and the total student count."""

    students: DataFrame
    total: int


def scan_students(table: CellTable) -> StudentScanResult:
    """Return the latest record for each student and the student count, which is computed from row keys only."""
    total = table.cells().select("row_key").distinct().count()
    logger.info("%s: %d students", table.path, total)
    return StudentScanResult(table.scan(COLUMN_FAMILY, STUDENT_SCHEMA), total)


def put_students(lines: DataFrame, table: CellTable) -> LineCounts:
    """Write the well-formed ``row_key,name,gender,age`` lines as new versions; a higher ``line_id`` is newer."""
    num_loaded = table.put(
        STUDENT_LAYOUT.parse(lines.select("line_id", "line")),
        COLUMN_FAMILY,
        order="line_id",
    )
    return LineCounts(num_loaded, lines.count() - num_loaded).logged(table.path)
