"""Runnable jobs: each reads the system's tables under a root folder and returns a DataFrame.

Every job is a function of (spark, root). Jobs that publish or store
results write them under a fresh folder of the shared checkpoint folder
and return what they read back. Where a job's result can be stated in
SQL, the module holds that statement beside it (a constant ending in
_SQL, DuckDB dialect over views named like the tables) as a test oracle.
"""
