"""Column expressions, all evaluated in the JVM.

Column arguments typed `str` accept a column name or any SQL expression. Larger expressions are written
in SQL, which takes one Py4J call where the equivalent Column tree would take hundreds.
"""
