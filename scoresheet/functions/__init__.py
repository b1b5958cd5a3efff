"""Column expressions for PGN text, ratings, results and clocks. All of them run in the JVM."""
