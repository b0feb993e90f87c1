"""Column operators and reports: DataFrame in, DataFrame out."""
