"""Jobs that prepare text corpora for training language models.

Each module holds one operator over DataFrames and the function of
``(spark, folder)`` that applies it to a whole table.  Nothing else in the
library imports this subpackage.
"""
