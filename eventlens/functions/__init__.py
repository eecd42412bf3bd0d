"""Column expressions for time, text, JSON and numbers. All of them run in the JVM."""
