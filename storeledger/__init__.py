"""storeledger: loads and audits of a clothing retailer's sales warehouse on Spark.

Subpackages:

* ``sources``   declared raw-table schemas, code-list lookups, the warehouse
                writer and the load step logger
* ``functions`` column expressions shared by the jobs
* ``operators`` DataFrame-to-DataFrame building blocks: dimension sync and
                upsert, facts, audits, log reports, analytics
* ``plans``     jobs over a folder of raw tables: loads, audits, reports, the
                nightly load and its restart, ingestion with quarantine
* ``streaming`` the same results maintained continuously from file streams
"""
