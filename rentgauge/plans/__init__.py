"""End-to-end jobs. Each takes a Spark session and a root folder of listing
tables (or a ``ListingTables``) plus parameters, and returns a lazy DataFrame."""

from importlib import resources


def expected_sql(name: str) -> str:
    """The DuckDB SQL that states what query ``name`` returns over the raw tables.

    It is kept beside each job as an independent statement of its result and
    is used by the tests; the jobs themselves never run it.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
