"""Ready-made jobs over a folder of tables (one Parquet dataset per table name).

Each job is a function ``(spark, tables) -> DataFrame`` where ``tables`` is the
folder path.  Jobs that write files put them in fresh folders under the
session's ``spark.checkpoint.dir`` and return the written result read back.
Where a job's result can be stated in SQL, the module holds that SQL as a
constant named after what it computes, for checking against another engine.
"""
