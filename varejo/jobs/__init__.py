"""Jobs that write: summary refreshes, post collection, workbook ingest, dated
snapshots, merges and the table lifecycle.  Each job reads DataFrames, writes to
catalog tables and returns the rows it wrote."""
