"""DataFrame -> DataFrame transforms composed from Spark built-ins."""
