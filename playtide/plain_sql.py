"""Reference implementations in plain DuckDB SQL, used to validate the output of the Spark jobs.

Each query lives in the ``sql`` folder of the package that computes the same result. It can select
from other queries by declaring them on its first line, e.g. ``-- uses: dim_game, fact_reviews``.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
USES_DIRECTIVE = "-- uses:"


def find_sql_files(*roots: Path) -> dict[str, Path]:
    """Map query names to SQL files in this package and in any ``roots`` with the same layout."""
    return {
        path.stem: path
        for root in (PACKAGE_DIR, *roots)
        for path in root.glob("*/sql/*.sql")
    }


def statement(name: str, *roots: Path) -> str:
    """Build a self-contained query over the raw tables, with its dependencies inlined as CTEs."""
    sql_files = find_sql_files(*roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        query = sql_files[cte_name].read_text(encoding="utf-8")
        for line in query.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = f"{cte_name} AS (\n{query})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
