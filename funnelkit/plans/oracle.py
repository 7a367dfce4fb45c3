"""DuckDB SQL stating the results of the queries whose output SQL can express,
over the raw tables registered as views under their own names. Each file in
``sql/`` is named after the query it states; the tests compare the Spark jobs
with them."""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("funnelkit.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def load(name: str) -> str:
    """The complete statement for ``name``: the shared staging and mart CTEs of
    ``_staging.sql``, any further CTEs the query's file adds (a file may start
    with ``, name AS (...)``), then the query's own SELECT."""
    raw = _read(name)
    own = _strip_comments(raw)
    # A first line "-- with NAME" pulls in the further shared CTEs of NAME.sql.
    first = raw.splitlines()[0] if raw else ""
    if first.startswith("-- with "):
        own = _strip_comments(_read(first[len("-- with "):].strip())) + "\n" + own
    shared = _strip_comments(_read("_staging"))
    # "{shared}" stands for the shared CTEs over other events.
    own = own.replace("{shared}", shared)
    if not own.startswith(","):
        own = "\n" + own
    return "WITH " + shared + own


def queries() -> dict[str, str]:
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files("funnelkit.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: load(n) for n in names}
