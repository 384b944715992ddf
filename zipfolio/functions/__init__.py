"""Column expression builders.  Everything here returns a ``pyspark.sql.Column`` built from Spark
built-ins, so expressions stay inside whole-stage code generation."""
