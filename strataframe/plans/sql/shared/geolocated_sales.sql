SELECT * FROM (${described_sales}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
