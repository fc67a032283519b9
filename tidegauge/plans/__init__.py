"""Built-in jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame."""
