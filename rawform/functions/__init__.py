"""Column expressions: text cleaning, JSON value reading and HTML page reading."""
