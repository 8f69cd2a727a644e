"""Named jobs over a folder of tables; each takes ``(spark, root)``."""
