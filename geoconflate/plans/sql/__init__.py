"""Brute-force reference implementations of the jobs in DuckDB SQL, used by the tests to verify job output.

Each file is a single SELECT over the input tables. A first line of `-- uses: a, b` includes other files as CTEs.
With `-- uses: a AS t, b`, file `a` overrides the table or file `t` in all subsequent CTEs.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str) -> str:
    """Build a self-contained statement for `<name>.sql`, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, alias: str | None = None) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(*dependency.strip().split(" AS "))
        ctes.setdefault(alias or cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
