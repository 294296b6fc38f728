"""Structured Streaming jobs over arriving files: running line-month totals, row
de-duplication, daily units under a watermark, post search, hashtag counts and
workbook ingest.  Every job keeps its progress and state in a checkpoint folder,
so a restart resumes where the last committed micro-batch ended."""
