"""Column expressions: JSON values, numbers, digests, codes and coordinates."""
