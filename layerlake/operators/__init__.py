"""DataFrame operators that take their column names as parameters."""
