"""Table-level operators: DataFrame in, DataFrame out, chainable with ``df.transform``."""
