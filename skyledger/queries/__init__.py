"""Ready-to-run queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is read-only and contains one ``<table>.parquet`` per feed and warehouse table. A query that modifies
tables runs its job on a clone in the shared checkpoint directory and reads its result from that clone.

Where a result can be expressed in plain SQL, a constant next to the query holds the equivalent DuckDB SQL, and the
tests compare the two. The SQL omits columns with arbitrary values, such as newly generated surrogate keys.
"""
