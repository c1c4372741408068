"""Named queries over a directory of the bank's tables.

Each query is a function of ``(spark, data_dir)`` that passes stored tables to the library's
DataFrame functions. Queries that write output also take ``output_dir``, which defaults to a new
directory under the cluster's shared scratch directory.
"""
