"""Batch jobs. Each reads a folder of tables, overwrites its outputs, and returns its main result.

All are called as `job(spark, data_dir, out_dir=None, settings=DEFAULTS)`. Without `out_dir`, outputs are
written to a new folder under `spark.checkpoint.dir`. The `store_*` functions run the same steps on DataFrames.
"""
