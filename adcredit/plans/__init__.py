"""End-to-end jobs.  Each takes a SparkSession and the folder holding the raw
tables, reads them with their declared schemas, runs the operators and returns the
result as a DataFrame; jobs that produce a stored table or a report file write it
first and return what was written."""
