"""Job entry points. Each job takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables. Jobs that write data also take `out`, a dedicated output
directory; pass the same directory to rerun or resume the job. If `out` is omitted, the job writes
to a new directory under `spark.checkpoint.dir`.

A module `x` has a companion `x_sql` with equivalent DuckDB reference queries, which the tests use
to verify job results.
"""
