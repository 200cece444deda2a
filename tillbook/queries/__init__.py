"""Predefined queries over a directory of the shop's tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
write its output to a scratch directory and return the stored result.

Where a query can be expressed in SQL, the adjacent constant holds the equivalent DuckDB SQL over the same tables.
This reference SQL favors readability over scalability, and the tests compare the two results.
"""
