"""Column expressions for cleaning text, amounts, dates and CSV lines. All of them run in the JVM."""
