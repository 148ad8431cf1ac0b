"""The named jobs, each a function of ``(spark, data_dir)`` over the tables of a data folder.

``stored`` works on the stored approval table, ``topic`` on topic messages,
``files`` on export files, ``ingest`` runs streams and reporting runs;
``sql_rules`` restates the record rules in SQL for the jobs' SQL statements.
"""
