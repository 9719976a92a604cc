"""Column expressions for backup commands, paths and timestamps. All run natively in the JVM.

Building an expression takes many Py4J calls, so the most commonly used ones are cached.
"""
