"""DuckDB statements that state, independently of Spark, what some operators compute.

They run over the same tables registered as views under their names, and the tests compare the
Spark operators with them.
"""

from importlib import resources


def statement(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
