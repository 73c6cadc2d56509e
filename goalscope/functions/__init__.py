"""Column expressions (built-in Spark functions) and the one text-similarity UDF."""
