"""Column expressions built as Spark SQL strings.

Each function takes column names or SQL expressions as strings and returns a SQL expression, so calls compose
and work in `selectExpr`, `where` and `spark.sql`. Use `sql.named_columns` to convert them to columns:

    df.select("id", *named_columns(amount=finite_or_zero(parse_indonesian_number("cell"))))

All of these expressions run in the JVM.
"""
