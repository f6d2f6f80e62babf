"""One function per job, each taking (spark, tables_dir, **options)."""
