"""Column functions: cleaning, arrays, hashing and small-vector algebra."""
