"""Column expressions for parsing the input text formats. All of them run in the JVM."""
