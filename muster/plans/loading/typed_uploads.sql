WITH records AS MATERIALIZED (${upload_records})
${typed_records}
