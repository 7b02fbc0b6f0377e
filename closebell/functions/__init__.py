"""Column expressions: dates, log ids, numbers, prices, hash keys and XML."""
