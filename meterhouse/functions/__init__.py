"""Column expressions shared by the models and reports.

All of them use built-in Spark functions and stay within whole-stage codegen. Their arguments
are column names or SQL expressions.
"""
