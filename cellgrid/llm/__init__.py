"""Jobs that turn a corpus of web text into training data.

Each module holds one operator with a general interface (DataFrames in,
DataFrames or files out); ``queries`` applies them to a folder of tables.
Nothing else in the library imports this package.
"""
