"""Column expressions for the warehouse's formulas and string handling, all evaluated in the JVM."""
