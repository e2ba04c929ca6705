"""Schemas and column constraints for the stored tables and their inputs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REPORT_YEAR = 2021
MAX_NAME_LENGTH = 255
MAX_BATCH_ROWS = 1000

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_BYTES = BinaryType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table, keyed by ``id``, and its headerless source CSV file."""

    name: str
    schema: StructType
    name_column: str
    csv_fields: tuple[str, ...]

    @property
    def upload_column(self) -> str:
        """Name of the upload column that holds this table's file."""
        return f"file_{self.name}"


_HIRE_TYPES = {
    "id": _ID,
    "name": _TEXT,
    "hire_datetime": _TIME,
    "department_id": _ID,
    "job_id": _ID,
}

HIRE_COLUMNS = tuple(_HIRE_TYPES)
HIRE_VALUE_COLUMNS = ("name", "hire_datetime", "department_id", "job_id")
HIRE_REQUIRED_COLUMNS = ("id", "name", "hire_datetime", "department_id")
HIRE_ID_COLUMNS = ("id", "department_id", "job_id")
HIRE_CSV_COLUMNS = ("id", "name", "datetime", "department_id", "job_id")

DEPARTMENTS = Table(
    "departments", _schema(id=_ID, department=_TEXT), "department", ("id", "department")
)
JOBS = Table("jobs", _schema(id=_ID, job=_TEXT), "job", ("id", "job"))
# seq and batch_id identify the batch row that wrote a hire; both are null for other sources.
HIRES = Table(
    "hired_employees",
    _schema(**_HIRE_TYPES, seq=_ID, batch_id=_ID),
    "name",
    HIRE_CSV_COLUMNS,
)

DIMENSIONS = (DEPARTMENTS, JOBS)
TABLES = (DEPARTMENTS, JOBS, HIRES)

LINES_SCHEMA = _schema(line_no=_ID, line=_TEXT)

INPUT_SCHEMAS = {
    "department_lines": LINES_SCHEMA,
    "job_lines": LINES_SCHEMA,
    "hire_lines": LINES_SCHEMA,
    "uploads": _schema(
        upload_id=_ID,
        received_at=_TIME,
        **{table.upload_column: _BYTES for table in TABLES},
    ),
    "staged_hires": _schema(
        row_no=_ID, file_id=_ID, **dict.fromkeys(HIRE_CSV_COLUMNS, _TEXT)
    ),
    "written_dates": _schema(row_no=_ID, datetime=_TEXT),
    "hire_batches": _schema(seq=_ID, batch_id=_ID, received_at=_TIME, **_HIRE_TYPES),
}
