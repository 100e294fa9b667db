"""End-to-end jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output also take `out`, the root of their `Workspace`. Each module has a companion `<module>_sql`
with equivalent DuckDB queries, where SQL can express the result; the tests compare the jobs against those queries.
"""
