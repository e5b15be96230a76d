"""quarry: shop-event totals, word counts, leaked-account exposure indexes and sampled
estimates as Spark DataFrame and Structured Streaming jobs.

Layout:
  functions/  Column expressions (tokenizers, field parsing, seeded uniforms)
  sources/    readers that turn files, catalog tables and generated ranges into DataFrames
  sinks/      writers for text, CSV, Parquet, catalog, keyed and wide-column tables
  operators/  DataFrame transforms that do the work of each job
  streaming/  Structured Streaming jobs
  plans/      runnable jobs over a folder of input tables, one function per query
"""

__version__ = "0.1.0"
