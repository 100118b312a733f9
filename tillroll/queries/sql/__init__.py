"""What the queries return, stated independently in DuckDB SQL. The tests compare the two.

A statement reads the data set's tables by name, and the relations of ``shared_relations.sql``. The
statements aim to be plainly right on small data, not to scale.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_RELATIONS_PATH = _SQL_DIR / "shared_relations.sql"


def with_shared_relations(statement: str) -> str:
    return f"WITH RECURSIVE\n{_SHARED_RELATIONS_PATH.read_text()}\nSELECT * FROM (\n{statement}\n)"


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """The statement of each ``<query>.sql`` in ``folder``, by query name and ready to run."""
    files = sorted(set(folder.glob("*.sql")) - {_SHARED_RELATIONS_PATH})
    return {file.stem: with_shared_relations(file.read_text()) for file in files}
