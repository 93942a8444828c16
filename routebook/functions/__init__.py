"""Column expressions shared by the operators (all JVM-side unless noted)."""
