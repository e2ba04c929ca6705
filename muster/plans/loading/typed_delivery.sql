WITH records AS MATERIALIZED (${delivery_records})
${typed_records}
