"""Predefined reports over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the tables defined in `wordprior.sources.tables`. Reports that write output use
a new subdirectory of ``spark.checkpoint.dir``; call the jobs in `wordprior.plans` to set the path.

Reports that can be expressed in SQL have a matching constant with a DuckDB reference query, written
for clarity rather than performance. It documents the expected result, and the tests compare the two.
"""
