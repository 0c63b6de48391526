"""Named queries, each a function of a session and a dataset folder.

They wire a dataset's tables to operators and jobs. Those that write do so in a new lake below the
shared folder, so a dataset is never changed. The reports in `dashboard`, `audience`, `audits`,
`estimates` and `predictions` also take a `Lake` in place of the folder. Where SQL can state a
result, it stands in the `*_sql` module beside the query, in DuckDB's dialect, as an independent check.
"""
