"""Column expressions shared by the operators.

All of them are built from Spark SQL built-ins, so they run inside the JVM
and compose with whole-stage code generation and predicate pushdown.
"""
