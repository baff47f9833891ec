"""Runnable jobs over the stored tables.

Every public function here takes ``(spark, tables_dir)``, where
``tables_dir`` holds the Parquet tables (``readings``, ``stream_records``,
``csv_lines``, ``limit_lines``, ``alert_envelopes``, ``send_faults``), and
returns a DataFrame. Jobs that publish or deliver also write their output
below the session's shared checkpoint folder.
"""
