"""Example queries that run every job and report against a landing folder.

Each is a function `(spark, data_dir) -> DataFrame`. Queries that write data use a new target under
`spark.checkpoint.dir` and return what they read back from it, so they are safe to run on any data
and show how to use the library end to end. Their dates and names are defined in
`telemill.queries.sample`; production code passes its own to `telemill.jobs`.
"""
