"""Supply-chain planning analytics on Spark DataFrames.

The package turns raw planning extracts (MRP book, planning-tool receipts,
bills of material, routings, stock, movements, finance sheets and weekly
warehouse files) into the planning reports a site runs every day or week:
a 78-week inventory projection with months of cover, a volume budget
exploded through the bill of materials into capacity hours, period-close
stock valuation, warehouse occupancy history, and order and demand books.

Layout:
  sources    declared input schemas, readers and writers
  functions  column expressions, rule chains and the fiscal calendar
  operators  DataFrame-to-DataFrame building blocks per domain
  plans      runnable jobs that read the tables and assemble the operators
  streaming  the file-stream form of the warehouse history
"""

__version__ = "0.1.0"
