"""The ticket pipeline and its reports, composed from the operators.

Each ``*_job`` function takes ``(spark, tables_dir)``, reads the input tables
it needs from ``tables_dir`` and returns a DataFrame.
"""
