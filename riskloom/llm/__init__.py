"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

Operators take DataFrames and input column names; other columns never affect the result.
``queries`` applies each operator to the tables in a data directory.
"""
