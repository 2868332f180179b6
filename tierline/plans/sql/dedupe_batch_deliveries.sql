SELECT DISTINCT * FROM batch_extract
