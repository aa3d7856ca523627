"""Column-level cleansing and conversion expressions, all native Spark functions."""
