"""Column expressions shared by the operators: calendar keys, name and word
normalisation, workbook cell conversion and file classification.

Every function returns a pyspark ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""
