"""End-to-end jobs: each reads the raw tables of a data folder and returns one result table.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
also write files (examples, vocabularies, model versions, CSV exports) put
them under a fresh folder of the cluster's shared checkpoint folder and
return what they wrote.
"""
