"""DataFrame operators for event analytics.

Every operator takes DataFrames plus column names, sizes and predicates and
returns a DataFrame.  Order-sensitive operators take the order explicitly,
because DataFrames carry none.
"""
