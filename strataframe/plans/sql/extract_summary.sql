WITH subject AS (${geolocated_sales})
${summary}
