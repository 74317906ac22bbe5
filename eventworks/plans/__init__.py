"""The analytics jobs.  Each module holds DataFrame-to-DataFrame jobs, ``*_query`` runners
taking ``(spark, data_dir)``, and DuckDB SQL constants stating the exact result where one
exists."""
