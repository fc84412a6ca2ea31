"""End-to-end jobs. Each takes ``(spark, tables_dir, **params)`` and returns
the result DataFrame; ``run_*`` and ``write_*`` functions write the layouts
downstream consumers read."""
