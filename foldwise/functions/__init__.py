"""Column expressions that extend a query plan without triggering a Spark job."""
