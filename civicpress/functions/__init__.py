"""Column expressions. All use Spark built-in functions and run inside the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
