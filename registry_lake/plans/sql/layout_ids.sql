-- Every known id, and where it is.
SELECT *, in_legacy AND NOT (in_table AND in_documents) AS blocks_cleanup FROM presence
