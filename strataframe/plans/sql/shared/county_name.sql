CASE fips WHEN 6059 THEN 'Orange Cnty' WHEN 6111 THEN 'Ventura Cnty' ELSE 'Los Angeles Cnty' END
