"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each ``<name>.sql`` file holds one SELECT over the planning tables (registered
as views under their table names) and over other steps named in a leading
``-- uses: a, b`` line. :func:`load` inlines those steps as common table
expressions, in dependency order, so every returned text runs on its own.
Parameters are the jobs' defaults.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    deps: list[str] = []
    for line in _text(name).splitlines():
        if line.startswith("-- uses:"):
            deps += [d.strip() for d in line[len("-- uses:"):].split(",") if d.strip()]
    return deps


def _body(name: str) -> str:
    return "\n".join(line for line in _text(name).splitlines() if not line.startswith("--")).strip()


def available() -> list[str]:
    """Names of all reference queries in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The runnable SQL of ``name`` with its steps inlined."""
    order: list[str] = []

    def visit(step: str) -> None:
        for dep in _uses(step):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return _body(name)
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in order)
    return f"WITH {ctes}\n{_body(name)}"
