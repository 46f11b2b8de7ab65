"""DataFrame transformations and model fitting. Operators take DataFrames and are independent of storage paths."""
