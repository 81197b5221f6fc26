"""Gene-regulatory-network analytics on Spark.

Single-cell count matrices, motif rankings, TF-to-target edges, regulons and activity
scores are kept as long, sparse DataFrames. Every step of a regulon analysis (count
quality checks and gene filtering, cell subsampling, embeddings, edge post-processing,
module building and motif enrichment, regulon flattening / filtering / deduplication,
per-cell activity scoring and on/off calling) is a DataFrame plan that Catalyst
optimises and Spark distributes.

Layout:

* ``sources``   -- schema-checked readers of the Parquet tables and text formats.
* ``sinks``     -- writers and the skip-if-present materialisation of step outputs.
* ``functions`` -- reusable column expressions (list-text parsing, predicates, hashes).
* ``operators`` -- the analytical operators, one module per domain.
* ``plans``     -- whole jobs and named queries that read a table folder.
* ``streaming`` -- incremental on/off calling of activity scores as they arrive.
"""

__version__ = "0.1.0"
