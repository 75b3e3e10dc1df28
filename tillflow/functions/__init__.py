"""Native Spark SQL column expressions that never raise on invalid input."""
