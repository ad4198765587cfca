"""Report and layer definitions bound to the input tables.

Every public job takes ``(spark, data_dir, **params)`` and returns a DataFrame;
it reads only the tables it needs and leaves execution to the caller.
"""
