"""Reference SQL for DuckDB that defines the expected output of each job.

The ``.sql`` files are located next to the job code. They are written for clarity rather than scale,
read the inputs and stored tables by name, and serve as an independent check. ``${name}`` in a file
is replaced with the contents of ``name.sql``.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Load ``name.sql`` and recursively expand its includes."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_sql(match[1])}", sql)
