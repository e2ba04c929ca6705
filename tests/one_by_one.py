"""Pure-Python reference implementation of the load rules, processing input sequentially."""

import re
from datetime import datetime
from fractions import Fraction

from muster.functions.cells import MISSING_TOKENS

FILE_COLUMN_COUNTS = (2, 2, 5)


def parse_id(cell):
    match = re.fullmatch(
        r" *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))? *", cell or ""
    )
    if not match:
        return None
    max_exponent = len(cell) + 30
    exponent = max(-max_exponent, min(max_exponent, int(match[2] or 0)))
    value = int(Fraction(match[1]) * Fraction(10) ** exponent)
    return value if -(2**63) <= value < 2**63 else None


def parse_time(cell):
    try:
        return datetime.strptime(
            (cell or "").encode("ascii").decode(), "%Y-%m-%dT%H:%M:%SZ"
        )
    except ValueError:
        return None


def read_file(content, width):
    """Parse CSV bytes into a status and, if it is "ok", records of ``width`` cells each."""
    if content is None:
        return "missing", None
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "not_utf8", None
    records = []
    fields = [""]
    state = "fresh"
    record_start = 0
    for index, char in enumerate(text + "\n"):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields, state = [*fields, ""], "fresh"
        elif char in "\r\n":
            if text[record_start:index].strip(" \t"):
                records.append(fields)
            fields = [""]
            state = "fresh"
            record_start = index + 1
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return "malformed", None
        else:
            fields[-1] += char
            state = "plain"
    if state == "quoted" or any(any(record[width:]) for record in records):
        return "malformed", None
    padded = [
        [cell or None for cell in (record + [""] * width)[:width]] for record in records
    ]
    return ("ok", padded) if records else ("empty", None)


def normalize_records(records):
    """Replace missing cells with "" and drop records that are entirely empty."""
    normalized = [
        ["" if cell in (None, *MISSING_TOKENS) else cell for cell in r] for r in records
    ]
    return [record for record in normalized if any(record)]


def parse_hire(record):
    id, name, time, department_id, job_id = record
    row = (
        parse_id(id),
        name,
        parse_time(time),
        parse_id(department_id),
        parse_id(job_id),
    )
    return None if None in row else row


class ReferenceTables:
    """In-memory model of the three tables, as dictionaries keyed by id.

    ``applied`` holds the records applied by the most recent upload.
    """

    def __init__(self, departments, jobs, hires):
        self.names = {"department": dict(departments), "job": dict(jobs)}
        self.hires = {row[0]: row for row in hires}
        self.applied = []

    def load(self, *files):
        """Apply one upload and return its status and the counts of written and skipped hires."""
        self.applied = []
        statuses, records = zip(*map(read_file, files, FILE_COLUMN_COUNTS))
        if set(statuses) != {"ok"}:
            return "missing_file" if "missing" in statuses else "unreadable_file", 0, 0
        for dimension, file_records in zip(self.names, records):
            merged = self.names[dimension] | {
                parse_id(id): name for id, name in normalize_records(file_records)
            }
            if None in merged:
                return f"bad_{dimension}_id", 0, 0
            if len(set(merged.values())) < len(merged):
                return f"{dimension}_name_clash", 0, 0
            self.names[dimension] = merged
            for record_no, record in enumerate(file_records, 1):
                for id, name in normalize_records([record]):
                    self.applied.append(
                        (
                            f"{dimension}s",
                            record_no,
                            (parse_id(id), name, None, None, None),
                        )
                    )
        for record_no, record in enumerate(records[2], 1):
            for row in filter(None, map(parse_hire, normalize_records([record]))):
                self.applied.append(("hired_employees", record_no, row))
        parsed_hires = [parse_hire(record) for record in normalize_records(records[2])]
        upserts = {row[0]: row for row in parsed_hires if row}
        self.hires |= upserts
        return "loaded", len(upserts), parsed_hires.count(None)

    def rows(self):
        return [
            *[
                (f"{dimension}s", id, name, None, None, None)
                for dimension, names in self.names.items()
                for id, name in names.items()
            ],
            *[("hired_employees", *row) for row in self.hires.values()],
        ]
