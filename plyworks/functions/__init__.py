"""Column expressions. Except for those in `moves`, they use only built-in functions and run in the JVM."""
