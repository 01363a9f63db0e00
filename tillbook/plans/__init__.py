"""Jobs that write output: loads, merges, reports, messages and the end-to-end workbook-to-outbox pipeline."""
