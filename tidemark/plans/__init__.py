"""Jobs over a data folder: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``binlog.parquet`` (the landed change log), the snapshots
``user_base.parquet``, ``recharge_base.parquet``, ``provider_base.parquet``
and ``snapshot_points.parquet``.  Jobs compose the operators in
:mod:`tidemark.operators` and are lazy unless they publish output.
"""
