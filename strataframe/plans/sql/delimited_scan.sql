SELECT * FROM (${parsed_listings}) WHERE status <> 'skipped'
