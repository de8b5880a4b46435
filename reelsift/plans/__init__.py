"""Batch jobs.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that publish tables also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Each `<name>_sql`
module holds the reference SQL queries that the tests compare the jobs in `<name>` against.
"""
