"""End-to-end jobs. Each job function takes ``(spark, data_dir)``, reads the
input tables it needs from ``data_dir`` and returns its result DataFrame;
parameters default to the standard run and can be overridden by keyword."""
