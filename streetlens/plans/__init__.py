"""Named jobs: each reads a folder of tables and returns a result DataFrame.

Every job takes ``(spark, tables_dir)`` plus optional parameters, pins the
session to UTC and leaves the plan lazy unless its purpose is to write
(archives, snapshots, loads), in which case it writes and then returns the
report it promises.
"""
