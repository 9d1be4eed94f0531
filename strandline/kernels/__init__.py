"""NumPy kernels for the steps that SQL cannot express. Operators call them on bounded batches."""
