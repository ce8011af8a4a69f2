-- The number of values that a row of "subject" has.
len(list_filter(json_extract(to_json(subject), '$.*'), lambda cell: json_type(cell) <> 'NULL'))
