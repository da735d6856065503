"""Jobs and queries, with one package per domain.

A *job* takes DataFrames or paths and an output directory. A *query* takes ``(spark, data_dir)``,
runs on the standard tables in that directory with default settings and returns a DataFrame;
any files it writes go to a new directory in the shared workspace.
"""
