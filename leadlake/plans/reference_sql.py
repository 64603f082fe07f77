"""Reference SQL kept beside the plans: an independent statement of what each query returns.

The files in ``sql/`` are written for an embedded SQL engine over the raw tables registered as views
under their own names; tests run them and compare with the Spark jobs. ``{name}`` stands for the query of
the file with that name. Further folders may hold queries that build on these.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _files(folders: tuple[str, ...]) -> dict[str, str]:
    return {f[:-4]: os.path.join(folder, f) for folder in (SQL_DIR, *folders) for f in os.listdir(folder) if f.endswith(".sql")}


def available(*folders: str) -> list[str]:
    return sorted(_files(folders))


def reference_sql(name: str, *folders: str) -> str:
    with open(_files(folders)[name], encoding="utf-8") as fh:
        return re.sub(r"\{([a-z_]+)\}", lambda m: f"(\n{reference_sql(m[1], *folders)}\n)", fh.read())
