"""Generic DataFrame operators; the warehouse models configure them with column names."""
