"""The analyses: one function per job, grouped by business domain.

Each job takes ``(spark, tables_dir, ...)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame without collecting it.
"""
