"""Column expressions shared by the feeds and marts (all JVM-side, no UDFs)."""
