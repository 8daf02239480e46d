"""Column expressions (JVM-side, code-generated) shared by the jobs."""
