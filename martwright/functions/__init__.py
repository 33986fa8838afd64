"""Column expressions for text, delimited fields, numbers, dates and report labels.

All use built-in Spark functions, so they run in the JVM and behave the same with ANSI
mode on or off.
"""
