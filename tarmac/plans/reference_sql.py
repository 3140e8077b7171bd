"""DuckDB reference SQL for the jobs, kept as ``.sql`` files beside the plan modules.

Each file is named after the job it checks and reads the delivered tables as
views named after them. The SQL states what a job returns in the plainest
form, row by row, and serves as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_queries(folder: Path = _HERE) -> dict[str, str]:
    """``{job name: SQL}`` for every ``.sql`` file in ``folder``."""
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
