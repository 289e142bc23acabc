"""Row-level expression builders that take column names or Spark SQL and return Spark SQL strings.

Calls can be nested, and the results passed to `selectExpr`, `where` or `functions.expr`.
"""
