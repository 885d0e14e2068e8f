"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator. Operators take DataFrames and the names of the columns
they read, ignore all other columns, and return DataFrames; ``queries`` applies them with
production parameters to a folder of tables.
"""
