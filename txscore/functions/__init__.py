"""Column expressions shared by many operators; all built-in, JVM-side functions."""
