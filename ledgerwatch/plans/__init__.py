"""Predefined queries over the bank's data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; the numbers in its docstring are the
defaults of its optional parameters. Queries that write data do so in a new directory under
``spark.checkpoint.dir`` and read the output back to return it. Where the result can be expressed in
SQL, a constant next to the function holds the DuckDB equivalent, and the tests compare the two.

Transactions are *clean* if no core field is null and the amount is numeric, and *usable* if the
amount is also finite and the timestamp is valid. Unless a query says otherwise, duplicate rows are
included, strings are matched exactly, and currencies are not converted.
"""
