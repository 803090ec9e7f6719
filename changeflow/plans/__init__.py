"""Jobs and reports.  Each query is a function of ``(spark, data_dir)`` returning a DataFrame;
its expected-result SQL for DuckDB sits beside it as a module constant."""
