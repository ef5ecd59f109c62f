"""Complete jobs. Each public job takes ``(spark, tables_dir)``, reads the landed tables
in that folder and returns a DataFrame."""
