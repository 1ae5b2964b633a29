"""Small landed tables built by the tests."""


def landing(spark, tmp_path, **tables):
    """Write small landed tables (name → (rows, DDL schema)) into a folder and return its path."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
