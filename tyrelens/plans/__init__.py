"""Ready-to-run jobs: each reads the stored tables under a root folder,
applies the operators with the job's parameters and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **parameters)``. Several
modules also carry reference SQL (``*_SQL`` constants, DuckDB dialect, over
views named after the tables) stating what the job returns; the test suite
compares the two.
"""
