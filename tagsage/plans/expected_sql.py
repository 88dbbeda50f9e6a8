"""Expected results of the jobs as SQL, for DuckDB over the input tables
registered as views under their table names (``user_dump``, ``post_dump``, ...).

Each ``sql/<job>.sql`` file states what the job of that name returns in plain
SQL, written independently of the Spark plans, so tests can compare the two.
Steps that several jobs need, such as the parsed posts, are stated once in
``sql/shared/steps.sql``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_STEP = re.compile(r"(?:WITH )?(\w+) AS \(\n(.*?)\n\)(,?)\n", re.DOTALL)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _steps(sql: str) -> tuple[dict[str, str], str]:
    """The named steps at the start of a statement, and what follows them."""
    steps, at = {}, max(sql.find("WITH "), 0)
    while step := _STEP.match(sql, at):
        steps[step[1]], at = step[2], step.end()
        if not step[3]:
            break
    return steps, sql[at:]


def expected_sql(job: str) -> str:
    """The job's whole statement: the shared steps it needs, its own ones or in their place, each after those it reads."""
    own, select = _steps(_read(job))
    steps, needed = _steps(_read("shared/steps"))[0] | own, {}

    def need(text: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", text):
            if name in steps and name not in needed and steps[name] is not text:
                need(steps[name])
                needed[name] = f"{name} AS (\n{steps[name]}\n)"

    need(select)
    return f"WITH {',\n'.join(needed.values())}\n{select}" if needed else select


def all_queries() -> dict[str, str]:
    names = sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))
    return {n: expected_sql(n) for n in names}
