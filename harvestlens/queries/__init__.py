"""Jobs and reports as functions of `(spark, data_dir)`, where `data_dir` holds the standard Parquet tables.

Queries that write files use a new directory under `spark.checkpoint.dir`; call the job in
`harvestlens.plans` to choose the output path. The files in `sql` are equivalent queries in plain DuckDB SQL,
and the tests compare the two implementations.
"""
