"""Column expressions for text, dates and money. All are Spark built-ins and run in the JVM."""
