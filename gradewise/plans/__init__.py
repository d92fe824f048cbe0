"""End-to-end jobs built from the operators, and the queries over the project's tables.

Next to the query modules sit ``.sql`` files: each states in plain SQL, over
views named after the tables, what one query returns.  They serve as
independent references when testing the Spark plans.
"""

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` shipped beside the query modules."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
