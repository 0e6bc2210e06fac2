"""The jobs: each public ``name(spark, source_dir, ...)`` reads the raw tables
under ``source_dir`` and returns a DataFrame; the ``clean_*``/``build_*``
functions beside them are the DataFrame-to-DataFrame steps they compose."""
