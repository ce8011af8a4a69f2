WITH subject AS (${clean_properties})
${summary}
