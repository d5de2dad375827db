"""Column-level building blocks: tokenizing, line parsing, JSON and time handling.

Every function returns a Spark Column built from built-in expressions, so it
runs inside whole-stage code generation and never calls back into Python.
"""
