"""Named jobs over a data folder.

Every job takes ``(spark, data_dir)``: the folder holding the landed tables
``txn_messages``, ``card_txn_rows``, ``rate_xml_fetches`` and
``rate_html_pages`` as parquet.  Jobs return DataFrames and leave the
choice of sink to the caller unless the job itself is a sink.
"""
