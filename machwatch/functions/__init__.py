"""Column expressions: parsing, cleaning, rules, calendar and binary decoding.

Every function here returns a Spark ``Column`` built from built-in functions,
so it runs inside whole-stage code generation on the executors.
"""
