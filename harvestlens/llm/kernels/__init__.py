"""NumPy and Arrow kernels that process bounded batches of rows within a single Spark task."""
