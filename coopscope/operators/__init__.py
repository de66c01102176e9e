"""DataFrame transformations and small models fitted on DataFrames. None of them takes a file path."""
