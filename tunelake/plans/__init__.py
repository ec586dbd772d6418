"""End-to-end jobs. Each job function takes ``(spark, root)``, where ``root`` is a folder of
landed tables, and returns its report as a DataFrame. SQL constants beside a job state the
same report in plain SQL over the landed tables; the tests compare the two."""
