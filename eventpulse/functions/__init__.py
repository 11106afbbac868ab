"""Column expressions for time, money and text. All run in the JVM, without Python UDFs."""
