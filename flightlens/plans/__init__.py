"""Named jobs: each reads the stored tables of a data folder and runs one analysis.

Every job takes ``(spark, data_dir, **parameters)`` and returns a DataFrame;
the parameters default to the product's settings.
"""
