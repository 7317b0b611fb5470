"""Named queries over a snapshot directory, each a function of ``(spark, data_dir)``.

Queries apply the operators and jobs to the snapshot's tables. The snapshot is never modified:
jobs that write run against a scratch table or a scratch copy of the bucket, and the query returns
the job's output. Where a query can be expressed in SQL, a file of the same name in ``sql/`` holds
the DuckDB equivalent, and the tests compare the two results.
"""
