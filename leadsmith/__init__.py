"""leadsmith: a Spark-native lead directory pipeline.

Turns crawled business-directory pages and raw listing records into a
cleaned, scored and deduplicated contractor store, keeps that store as
versioned Parquet tables, parses language-model sales briefs into insight
tables and answers listing and statistics queries.  Every step is a
DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
