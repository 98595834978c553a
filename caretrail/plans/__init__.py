"""Job entry points. Each job takes `(spark, input_dir)`, runs end to end, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `.sql` files next to the jobs are DuckDB reference queries
that the tests compare job results against.
"""
