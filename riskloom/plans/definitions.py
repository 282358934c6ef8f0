"""Load the reference SQL definitions stored alongside the jobs."""

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_VIEWS = _ROOT / "views"


def sql_definitions(root_dir: Path = _ROOT) -> dict[str, str]:
    """Return the available DuckDB statements by job name, ready to run on the input tables."""
    files = sorted(file for file in root_dir.glob("*/*.sql") if file.parent != _VIEWS)
    return {
        file.stem: prepend_views(file.read_text(encoding="utf-8")) for file in files
    }


def prepend_views(statement: str) -> str:
    """Prepend the shared views that a statement depends on as CTEs, in dependency order."""
    views = {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(_VIEWS.glob("*.sql"))
    }

    def find_dependencies(sql: str) -> list[str]:
        direct_deps = [
            name for name in views if re.search(rf"(FROM|JOIN) {name}\b", sql)
        ]
        return [
            dep
            for name in direct_deps
            for dep in (*find_dependencies(views[name]), name)
        ]

    dependencies = dict.fromkeys(find_dependencies(statement))
    ctes = ",\n".join(f"{name} AS (\n{views[name]})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
