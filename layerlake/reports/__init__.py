"""Read-only analyses of the brewery directory and its extract log."""
