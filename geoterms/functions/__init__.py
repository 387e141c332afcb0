"""Column expressions for timestamps, locations and text. All of them run in the JVM."""
