"""Column expressions that turn text leaves into typed values and local dates."""
