"""vitrina: retail recommendation and retrieval analytics on Spark.

Invoice lines, store and customer files, a scraped product catalogue and
product vectors go in; clean tables, similarity matrices, ranked store and
product lists and their quality metrics come out. Every operator takes and
returns DataFrames, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
