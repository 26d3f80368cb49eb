"""The named jobs.  Each is a function of (spark, table_dir) returning a DataFrame.

Some modules also hold SQL text that states a job's result declaratively
over the same tables; the tests run it on an independent engine and compare.
"""
