"""Preparing text corpora for language-model training.

One module per operator. Operators take DataFrames and give DataFrames; beside
each operator stands a job ``(spark, data_dir) -> DataFrame`` that applies it to
a whole table.
"""
