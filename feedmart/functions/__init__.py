"""Column expressions for nulls, timestamps, paths, text and search patterns. All of them run inside the JVM."""
