"""Reports: one function per report, taking (spark, folder of extracts).

Each module also holds DuckDB SQL stating what its reports return; the tests
compare the Spark result with it.
"""
