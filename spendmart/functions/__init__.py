"""Column expressions shared by the builders; each returns a ``Column`` and stays JVM-side."""
