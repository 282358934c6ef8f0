"""Column expressions for row-level rules, each defined once and evaluated in the JVM."""
