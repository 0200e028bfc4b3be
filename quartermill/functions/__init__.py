"""Expression builders and numerical routines shared by the operators.

Most take and return Spark SQL strings: arguments and results are column names or self-contained expressions. The few
that need matrix algebra or a recurrence are Arrow UDFs and return columns.
"""
