"""PySpark jobs that turn public procurement open data into clean, published tables."""
