"""Column expressions for CSV parsing, path validation, type casting and global keys."""
