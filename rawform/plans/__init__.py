"""The two pipelines built from the generic operators: the product catalog crawl and
the OKR API ingest."""
