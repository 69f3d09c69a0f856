"""Reference SQL kept beside the operators.

Some queries have an independent statement of their result in plain SQL
(DuckDB dialect, over views named like the tables).  The files sit next
to the operator code as ``<query>.sql``; the test suite runs each one and
compares it with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def _sql_files():
    pkg = resources.files("cartonyard")
    for sub in ("operators", "sources", "streaming", "plans"):
        folder = pkg.joinpath(sub)
        if folder.is_dir():
            for f in folder.iterdir():
                if f.name.endswith(".sql"):
                    yield f


# Jobs whose returned rows are, by design, those of one query.
JOB_RESULTS = {
    "inbound_receiving_run": "receipt_progress",
    "order_generation_run": "order_headers",
    "packing_invoice_run": "issue_tickets",
    "stocktake_run": "reconcile_stocktake",
}


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL; a job shares the SQL of the query it returns."""
    sql = {f.name[:-4]: f.read_text() for f in sorted(_sql_files(), key=lambda f: f.name)}
    sql.update({job: sql[query] for job, query in JOB_RESULTS.items() if query in sql})
    return sql
