-- The CSV records of the delivered form files. Row 0 is the header.
${csv_records(form_files)}
