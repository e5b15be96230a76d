"""Column expressions: tokenizers, shop field parsing, CSV account parsing and dataset naming,
seeded uniforms and ratio arithmetic. All built-in Spark expressions."""
