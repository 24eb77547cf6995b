"""Jobs over a folder of source tables: reports, medallion layers, storage,
models, history and upserts.  Each takes ``(spark, source_folder)``."""
