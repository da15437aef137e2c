"""Built-in reports. Each takes a SparkSession and an export directory, and returns a DataFrame.

A report only selects tables, parameters and output columns, and delegates processing to analyses
and operators. Arrays are returned as delimited strings for compatibility with any sink.
Reports that persist data write to ``out_dir``, which defaults to the shared directory.
"""
