"""DataFrame-to-DataFrame operators: consolidation, ranking, post search,
data-quality checks, sketches and workbook conformance.  None of them collects
data to the driver; all are lazy plans for Catalyst to optimise."""
