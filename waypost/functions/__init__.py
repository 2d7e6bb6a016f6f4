"""Column expressions based on built-in Spark functions. Arguments are column names or SQL expressions."""
