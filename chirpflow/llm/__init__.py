"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator: main text of web pages (``page_text``), secrets
(``secret_scan``), personal data (``personal_data``), language (``language_id``),
exact and near duplicates (``exact_dedup``, ``simhash``), benchmark leaks
(``decontamination``), source mixing (``mixing``), shards (``sharding``) and
token files (``token_files``). ``queries`` applies them to a folder of tables.
"""
