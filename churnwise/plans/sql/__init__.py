"""Reference SQL of the jobs, one ``<job>.sql`` file each.

Each file states in plain SQL (DuckDB dialect, tables as views under their own
names) what the job of the same name returns; tests compare the Spark job
with it.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``; ``@other@`` stands for ``(<text of other.sql>)``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@([a-z_]+)@", lambda m: "(" + load(m.group(1)) + ")", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
